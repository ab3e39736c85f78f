"""A keyed permutation of ``0 .. size - 1`` and its inverse, as Spark expressions.

Each value is split into a row and a column of a nearly square grid. Each Feistel double round offsets
the row by a keyed hash of the column, then the column by a keyed hash of the row, which is invertible.
The grid can be slightly larger than ``size``, so out-of-range results are mapped back into range by
cycle walking (Black and Rogaway, 2002).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.numbers import integer_divide
from earshot.llm.tables import evaluate_once

DOUBLE_ROUNDS = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``size`` positions, keyed by ``seed``. Requires no lookup table or sort."""

    size: int
    seed: int

    def apply(self, position: Column) -> Column:
        """Map a position in ``0 .. size - 1`` to its permuted position."""
        return self._walk(position, self._encrypt)

    def invert(self, position: Column) -> Column:
        """Map a permuted position back to its original position."""
        return self._walk(position, self._decrypt)

    @property
    def _width(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def _height(self) -> int:
        return max(-(-self.size // self._width), 1)

    def _walk(self, position: Column, cipher: Callable[[Column], Column]) -> Column:
        """Apply ``cipher`` until the result is in range (cycle walking).

        Each out-of-range cell is visited at most once, and there are fewer of them than the grid width.
        """
        retries = F.array_repeat(F.lit(0), self._width * self._height - self.size)

        def retry_if_out_of_range(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(cipher(cell))

        return evaluate_once(
            cipher(position.cast("long")),
            lambda cell: F.when(cell < self.size, cell).otherwise(
                F.aggregate(retries, cell, retry_if_out_of_range)
            ),
        )

    def _encrypt(self, value: Column) -> Column:
        def double_round(cell: Column, round_number: Column) -> Column:
            column = cell % self._width
            row = F.pmod(
                integer_divide(cell, self._width) + self._shift(round_number, column),
                self._height,
            )
            return row * self._width + F.pmod(
                column + self._shift(-round_number, row), self._width
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(DOUBLE_ROUNDS)), value, double_round
        )

    def _decrypt(self, value: Column) -> Column:
        def double_round(cell: Column, round_number: Column) -> Column:
            row = integer_divide(cell, self._width)
            column = F.pmod(
                cell % self._width - self._shift(-round_number, row), self._width
            )
            return (
                F.pmod(row - self._shift(round_number, column), self._height)
                * self._width
                + column
            )

        return F.aggregate(
            F.sequence(F.lit(DOUBLE_ROUNDS), F.lit(1)), value, double_round
        )

    def _shift(self, round_number: Column, half: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed).cast("long"), round_number, half), 2
        )
