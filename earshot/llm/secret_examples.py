"""Synthetic credentials and hard negatives, embedded in ordinary text to train the secret tagger.

A labelled dataset of real secrets cannot be stored safely. All values here are randomly generated in the
published formats of common services and are not valid credentials.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

# In a template, <a20> expands to 20 random characters from alphabet a, and <w> to a word from the passage.
ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": string.hexdigits[:16],
    "l": string.ascii_lowercase + string.digits,
    "s": string.ascii_letters + string.digits + "-_",
    "u": string.ascii_uppercase + string.digits,
}
# Credentials that are recognisable without context.
KEY_FORMATS = (
    "ghp_<a36>",
    "gho_<a36>",
    "github_pat_<a22>_<a59>",
    "glpat-<a20>",
    "sk-<a48>",
    "sk_live_<a24>",
    "xoxb-<d12>-<d12>-<a24>",
    "AIza<a35>",
    "AKIA<u16>",
    "ASIA<u16>",
    "hf_<a34>",
    "npm_<a36>",
    "eyJ<a33>.eyJ<a60>.<s42><a1>",
    "<h32>",
    "<h40>",
    "<a40>",
)
# Values that can only be identified as secrets from their context.
PASSWORD_FORMATS = (
    "<a10><d1>",
    "<a16>",
    "<l11><d1>",
    "<l20>",
    "<a24>",
    "<a8><b30><a2>",
    "<w><d4>",
    "<a6>-<a6>-<a6>",
)
SECRET_CONTEXTS = (
    "password = {}",
    'password: "{}"',
    "passwd={}",
    "pwd={};",
    "the password is {}",
    "passphrase: {}",
    'token = "{}"',
    '"access_token": "{}",',
    "API_KEY={}",
    "apikey: '{}'",
    "secret: {}",
    "client_secret={}&",
    "export SECRET_KEY={}",
    "secret_access_key = {}",
    "private_key: {}",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "--password {}",
    "postgres://<w>:{}@<w>.example.com/<w>",
)
NON_SECRET_FORMATS = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<w>.<d2>@<w><d1>.example.com",
    "<w>@<w>.example.org",
    "https://www.example.org/<w>/<d4>.html",
    "https://example.com/watch?v=<a11>",
    "/usr/lib/<w>/<w>_<w>.so.<d1>",
    "<d16>",
    "<d4> <d4> <d4> <d4>",
    "+1 (<d3>) <d3>-<d4>",
    "<d3>.<d2>.<d3>.<d1>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "v<d1>.<d2>.<d1>",
    "#<h6>",
    "commit <h7>",
    "order <u9>",
    "DE<d20>",
    "getElementsByTagName(<w>)",
    "AbstractSingletonProxyFactoryBean",
    "convertUtf8ToBase64String",
    "x86_64",
    "the password is required",
    "password reset",
    "a secret <w>",
    "token <w>",
    "token = None",
    "password = input()",
    "API_KEY=$API_KEY",
    "<w>",
    "<w>_<w>",
)
NON_SECRET_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    '<w> = "{}"',
    "<w>: {}",
    "name={}",
    '"id": "{}",',
    "({})",
)


class TaggedText(NamedTuple):
    """A text with the start and end code point offsets of each secret."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> Iterator[TaggedText]:
    """Yield snippets from ``passages``, injecting a secret into half and a hard negative into the rest."""
    rng = Random(seed)
    word_lists = [words for passage in passages if (words := passage.split())] or [
        ["some", "plain", "words"]
    ]
    for index in range(count):
        words = rng.choice(word_lists)
        is_secret = index % 2 == 0
        if not is_secret:
            context, value = rng.choice(NON_SECRET_CONTEXTS), rng.choice(
                NON_SECRET_FORMATS
            )
        elif rng.random() < 0.5:
            context, value = rng.choice(SECRET_CONTEXTS), rng.choice(PASSWORD_FORMATS)
        else:
            context, value = rng.choice(
                NON_SECRET_CONTEXTS * 4 + SECRET_CONTEXTS
            ), rng.choice(KEY_FORMATS)
        prefix, suffix, value = (
            _fill_template(part, words, rng) for part in (*context.split("{}"), value)
        )
        insert_at = rng.randint(0, len(words))
        before = " ".join(
            [*words[max(insert_at - rng.randint(0, 5), 0) : insert_at], prefix]
        )
        after = (
            suffix
            + rng.choice(" \n")
            + " ".join(words[insert_at : insert_at + rng.randint(0, 5)])
        )
        yield TaggedText(
            before + value + after,
            [(len(before), len(before + value))] if is_secret else [],
        )


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[1] == "w":
            return "".join(filter(str.isalpha, rng.choice(words))) or "word"
        return "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2])))

    return re.sub(r"<([a-z])(\d*)>", expand_placeholder, template)
