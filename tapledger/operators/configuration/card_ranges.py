"""Card number ranges: prefix conversion, overlap resolution and diffs between range tables.

A range is ``(range_low, range_high, brand)``. The bounds are inclusive and are digit strings of equal length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.plans.joins import lookup_join
from tapledger.plans.lineage import materialize_and_count
from tapledger.plans.ordered import with_running_aggregates

RANGE_DIGITS = 12

# Sentinel for the start of a gap. Null cannot be used because it means "no change".
_NO_BRAND = ""


def convert_ranges_to_prefixes(ranges: DataFrame) -> DataFrame:
    """Return the minimal set of ``prefix`` and ``brand`` rows that covers each range exactly.

    A nested range yields longer prefixes, so it takes precedence in a longest-prefix match. If two ranges yield
    the same prefix, the narrower range takes precedence, with ties broken by the lowest brand.
    """
    return _resolve_prefix_brands(ranges).select("prefix", "claim.brand")


def resolve_overlaps(ranges: DataFrame) -> DataFrame:
    """Return maximal non-overlapping ranges, giving each number the brand of the narrowest range containing it.

    Ties are broken by the lowest brand. The brand can change only at a range boundary. Each boundary point is
    equi-joined to its containing ranges on its twelve prefixes, so a range that contains most others costs no
    more than any other.
    """
    points = ranges.select(
        F.explode(F.array(*_get_range_bounds())).alias("point")
    ).distinct()
    prefixes = F.transform(
        F.sequence(F.lit(1), F.lit(RANGE_DIGITS)),
        lambda length: F.left(_zero_pad(F.col("point")), length),
    )
    point_prefixes = points.withColumn(
        "prefix", F.explode_outer(F.when(F.col("point") < 10**RANGE_DIGITS, prefixes))
    )
    resolved_brand = F.coalesce(F.min("claim")["brand"], F.lit(_NO_BRAND))
    matches = lookup_join(
        materialize_and_count(point_prefixes),
        _resolve_prefix_brands(ranges),
        ["prefix"],
    )
    point_brands = matches.groupBy("point").agg(resolved_brand.alias("brand"))
    change_points = (
        _with_previous_values(point_brands, "brand")
        .filter("NOT brand <=> earlier_brand")
        .select("point", "brand")
    )
    return _build_ranges_from_change_points(change_points, "brand")


def diff_ranges(old_ranges: DataFrame, new_ranges: DataFrame) -> DataFrame:
    """Diff two results of :func:`resolve_overlaps` into maximal ranges with a constant old and new brand.

    Ranges with no brand on either side are omitted.
    """

    def get_change_points(ranges: DataFrame, brand_column: str) -> DataFrame:
        start, end = _get_range_bounds()
        start_point = F.struct(start, F.col("brand"))
        end_point = F.struct(end, F.lit(_NO_BRAND))
        schema = f"struct<point: bigint, {brand_column}: string>"
        return ranges.select(
            F.inline(F.array(start_point.cast(schema), end_point.cast(schema)))
        )

    all_points = get_change_points(old_ranges, "old_brand").unionByName(
        get_change_points(new_ranges, "new_brand"), allowMissingColumns=True
    )
    merged_points = all_points.groupBy("point").agg(
        *[F.max(name).alias(name) for name in ("old_brand", "new_brand")]
    )
    change_type = (
        F.when(F.isnull("old_brand"), "added")
        .when(F.isnull("new_brand"), "removed")
        .when(F.col("old_brand") == F.col("new_brand"), "unchanged")
        .otherwise("changed")
    )
    return _build_ranges_from_change_points(
        merged_points, "old_brand", "new_brand"
    ).withColumn("change", change_type)


def _get_range_bounds() -> tuple[Column, Column]:
    """Return a range's inclusive start and exclusive end."""
    return F.col("range_low").cast("bigint"), F.col("range_high").cast("bigint") + 1


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), RANGE_DIGITS, "0")


def _with_previous_values(points: DataFrame, *columns: str) -> DataFrame:
    """Add ``earlier_<name>``, each column's last value before each point. Large inputs are range-partitioned."""
    keyed_points = materialize_and_count(points.withColumn("line", F.lit(0)))
    last_value_columns = {f"earlier_{name}": F.col(name) for name in columns}
    return with_running_aggregates(
        keyed_points,
        ["line"],
        ["point"],
        lasts=last_value_columns,
        include_current=False,
    )


def _build_ranges_from_change_points(
    change_points: DataFrame, *brand_columns: str
) -> DataFrame:
    """Build the ranges between consecutive brand change points, excluding gaps with no brand."""
    return (
        _with_previous_values(change_points, "point", *brand_columns)
        .select(
            _zero_pad(F.col("earlier_point")).alias("range_low"),
            _zero_pad(F.col("point") - 1).alias("range_high"),
            *[
                F.nullif(f"earlier_{name}", F.lit(_NO_BRAND)).alias(name)
                for name in brand_columns
            ],
        )
        .dropna("all", subset=list(brand_columns))
    )


def _resolve_prefix_brands(ranges: DataFrame) -> DataFrame:
    """Return each ``prefix`` with ``claim``, the breadth and brand of the narrowest range that yields it."""
    # For each prefix length, `first` to `last` are the prefixes that are fully contained in the range.
    prefix_bounds = (
        ranges.selectExpr(
            "brand",
            "bigint(range_low) AS low",
            "bigint(range_high) AS high",
            "length(range_low) AS width",
        )
        .selectExpr("*", "explode(sequence(1, width)) AS kept")
        .selectExpr("*", "bigint(rpad('1', width - kept + 1, '0')) AS block")
        .selectExpr(
            "brand",
            "kept",
            "(high - low + 1) / power(10, width) AS breadth",
            "(low + block - 1) div block AS first",
            "(high + 1) div block - 1 AS last",
        )
        .filter("first <= last")
    )
    # A prefix is redundant if its parent is fully contained, which leaves at most nine candidates at each end.
    candidates_sql = "array_union(sequence(first, least(first + 8, last)), sequence(greatest(last - 8, first), last))"
    return (
        prefix_bounds.withColumn("number", F.explode(F.expr(candidates_sql)))
        .filter(
            "kept = 1 OR number - number % 10 < first OR number - number % 10 + 9 > last"
        )
        .groupBy(F.expr("lpad(string(number), kept, '0')").alias("prefix"))
        .agg(F.min(F.struct("breadth", "brand")).alias("claim"))
    )
