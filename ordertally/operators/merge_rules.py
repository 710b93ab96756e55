"""Rules that define how a merge updates rows with matching keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

# The column that identifies the commit that wrote a stored row.
VERSION_COLUMN = "_version"

# The version of rows adopted (imported) from another table and not yet matched by any merge.
BASELINE_VERSION = 0

_LATEST = f"max_by({{0}}, {VERSION_COLUMN})"
_SUM = "sum({0})"
_SUM_UNLESS_NULL = "if(count({0}) = count(*), sum({0}), NULL)"

# Supported per-column update rules for matched rows.
COLUMN_RULES = {
    "add": _SUM,
    "greatest": "max({0})",
    "least": "min({0})",
    "replace": _LATEST,
}


@dataclass(frozen=True)
class MergeRule:
    """A rule for combining rows with the same key, using one SQL aggregate per column.

    Every aggregate must give the same result when reapplied to its own partial results, as sums,
    maxima and sketch unions do. This lets a table combine its rows in any grouping.
    """

    keys: list[str]
    default: str
    """The aggregate for a column, with ``{0}`` standing for its name."""
    overrides: dict[str, str] = field(default_factory=dict)
    """Aggregates of the columns that don't use the default."""
    keep: str = "true"
    """A combined row that fails this SQL condition counts as deleted."""
    strict_nulls: bool = False
    """Whether a null key matches nothing, so that each merge inserts its own row for it."""
    keeps_repeats: bool = False
    """Whether adopted rows with the same key stay apart until a merge matches that key."""

    @classmethod
    def replacing(
        cls, keys: Sequence[str], *, keep: str = "true", strict_nulls: bool = False
    ) -> "MergeRule":
        """Create a rule that replaces a matched row with the source row."""
        return cls(list(keys), _LATEST, {}, keep, strict_nulls)

    @classmethod
    def adding(
        cls,
        keys: Sequence[str],
        overrides: Mapping[str, str] | None = None,
        *,
        keep: str = "true",
        strict_nulls: bool = False,
    ) -> "MergeRule":
        """Create a rule that sums matched rows' measures. Nulls propagate with ``strict_nulls``."""
        default = _SUM_UNLESS_NULL if strict_nulls else _SUM
        return cls(list(keys), default, dict(overrides or {}), keep, strict_nulls)

    @classmethod
    def by_column(
        cls,
        keys: Sequence[str],
        rules: Mapping[str, str],
        *,
        strict_nulls: bool = False,
    ) -> "MergeRule":
        """Create a rule from per-column `COLUMN_RULES` names. Unlisted columns are summed."""
        if unknown := set(rules.values()) - set(COLUMN_RULES):
            raise ValueError(
                f"unknown rules {sorted(unknown)}; choose from {list(COLUMN_RULES)}"
            )
        overrides = {
            name: COLUMN_RULES[rule].format(f"`{name}`")
            for name, rule in rules.items()
            if rule != "add"
        }
        return cls.adding(keys, overrides, strict_nulls=strict_nulls)

    @classmethod
    def greatest(
        cls,
        keys: Sequence[str],
        ranking: Sequence[str],
        overrides: Mapping[str, str] | None = None,
    ) -> "MergeRule":
        """Create a rule that keeps the greatest tuple of ``ranking`` columns; nulls sort lowest."""
        return cls(
            list(keys),
            f"max(struct({', '.join(ranking)})).{{0}}",
            dict(overrides or {}),
        )

    def prepare(self, source: DataFrame, schema: StructType) -> DataFrame:
        """Reduce a merge source to one row per key, with the columns and types of ``schema``."""
        rows = source.withColumn(VERSION_COLUMN, lit(0))
        aggregates = [expr(aggregate) for aggregate in self._aggregates(schema)]
        reduced = rows.groupBy(*self.keys).agg(
            count("*").alias("_source_rows"), *aggregates
        )
        if self.default == _LATEST:
            message = concat(
                lit("ambiguous merge: the source has several rows for the key "),
                to_json(struct(*self.keys), {"ignoreNullFields": "false"}),
            )
            reduced = reduced.filter(
                assert_true(col("_source_rows") == 1, message).isNull()
            )
        return reduced.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def combine(self, stored: DataFrame, schema: StructType) -> DataFrame:
        """Combine the stored rows of several commits."""
        aggregates = [expr(aggregate) for aggregate in self._aggregates(schema)]
        groups = stored.groupBy(*(expr(group) for group in self._grouping()))
        columns = [*schema.names, VERSION_COLUMN]
        combined = groups.agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN), *aggregates
        ).select(*columns)
        if not self.keeps_repeats:
            return combined
        is_merged = col(VERSION_COLUMN) > BASELINE_VERSION
        baseline = stored.filter(~is_merged).alias("adopted")
        merged = stored.filter(is_merged).alias("merged")
        unmatched = baseline.join(merged, expr(self._same_key()), "left_anti")
        return combined.filter(is_merged).union(unmatched.select(*columns))

    def combine_sql(self, relation: str, schema: StructType) -> str:
        """Build a view's FROM clause that applies `combine` and the ``keep`` filter."""
        columns = ", ".join(
            [*(f"`{key}`" for key in self.keys), *self._aggregates(schema)]
        )
        grouping = ", ".join(self._grouping())
        query = f"SELECT {columns} FROM {relation} GROUP BY {grouping}"
        if self.keeps_repeats:
            names = ", ".join(
                f"`{name}`" for name in dict.fromkeys([*self.keys, *schema.names])
            )
            query += f""" HAVING max({VERSION_COLUMN}) > {BASELINE_VERSION}
                UNION ALL SELECT {names} FROM {relation} AS adopted ANTI JOIN {relation} AS merged
                ON merged.{VERSION_COLUMN} > {BASELINE_VERSION} AND {self._same_key()}
                WHERE {VERSION_COLUMN} = {BASELINE_VERSION}"""
        return f"({query}) WHERE {self.keep}"

    def _same_key(self) -> str:
        equality_op = "=" if self.strict_nulls else "<=>"
        return " AND ".join(
            f"adopted.`{key}` {equality_op} merged.`{key}`" for key in self.keys
        )

    def _grouping(self) -> list[str]:
        keys = [f"`{key}`" for key in self.keys]
        if not self.strict_nulls:
            return keys
        any_null = " OR ".join(f"{key} IS NULL" for key in keys)
        return [*keys, f"if({any_null}, {VERSION_COLUMN}, NULL)"]

    def _aggregates(self, schema: StructType) -> list[str]:
        return [
            f"CAST({self._aggregate(column.name)} AS {column.dataType.simpleString()})"
            f" AS `{column.name}`"
            for column in schema
            if column.name not in self.keys
        ]

    def _aggregate(self, name: str) -> str:
        return self.overrides.get(name) or self.default.format(f"`{name}`")
