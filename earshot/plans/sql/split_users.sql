SELECT *, if(bucket < 80, 'train', 'test') AS split
FROM (
    SELECT *, coalesce(('0x' || left(md5('42:' || customer_id), 8))::BIGINT % 100, 99)::INTEGER AS bucket
    FROM {{label_users}}
)
