"""Slices of the star schema by any attribute that its relationships reach.

A request names a measure, attributes and filters.  Which dimensions have to be
joined follows from the attributes; a measure whose fact has no key to one of them is
refused.  Facts are first added up by their keys, so dimensions are joined to
groups instead of fact rows, and means stay exact because sums and counts are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.sources.lake import ensure_checkpoint_dir

#: The key by which each fact reaches a dimension.
RELATIONSHIPS = {
    "sales": {"dim_date": "day", "dim_product": "product_id", "dim_store": "store_id", "dim_channel": "channel_id"},
    "predictions": {"dim_store": "store_id"},
}


@dataclass(frozen=True)
class Measure:
    """A count of rows, or the sum or mean of a column over the rows that have it."""

    fact: str
    kind: str
    column: str | None = None

    def value(self) -> Column:
        if self.kind == "count":
            return F.sum("n_rows")
        total = F.sum(f"sum_{self.column}")
        return F.try_divide(total, F.sum(f"n_{self.column}")) if self.kind == "mean" else total


MEASURES = {
    "lines": Measure("sales", "count"),
    "mean_rain": Measure("sales", "mean", "rain_avg"),
    "mean_distance_km": Measure("sales", "mean", "distance_km"),
    "actual_total": Measure("predictions", "sum", "actual"),
}


@dataclass(frozen=True)
class Request:
    number: int
    measure: str
    by: Sequence[str] = ()
    where: Mapping[str, object] = field(default_factory=dict)


class UnreachableError(ValueError):
    """An attribute that no relationship of the fact leads to."""


def needed_dimensions(fact: str, attributes: Sequence[str], dims: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """The dimensions to join to a fact, each with the attributes taken from it."""
    needed: dict[str, list[str]] = {}
    for attribute in dict.fromkeys(attributes):
        found = next((d for d in RELATIONSHIPS[fact] if attribute in dims[d].columns), None)
        if found is None:
            raise UnreachableError(f"{fact} cannot be sliced by {attribute}")
        needed.setdefault(found, []).append(attribute)
    return needed


def add_up(fact: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows, and the sum and count of each column, per combination of keys."""
    sums = [x for c in columns for x in (F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))]
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *sums)


def with_attributes(groups: DataFrame, fact: str, attributes: Sequence[str], dims: Mapping[str, DataFrame]) -> DataFrame:
    """``groups`` with the attributes of their keys; NULL where the key is missing or unknown."""
    for name, wanted in needed_dimensions(fact, attributes, dims).items():
        key = RELATIONSHIPS[fact][name]
        side = dims[name].select(F.col(key).alias("_key"), *[F.col(a).alias(f"_{a}") for a in wanted])
        groups = groups.join(side, F.col(key) == F.col("_key"), "left").drop("_key")
    return groups


def answer_requests(
    facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], requests: Sequence[Request], measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """(request_id, member_1 …, value, status) for each request, ``unreachable`` where one is refused.

    Members are the values of the request's attributes as text.  Each fact is read
    once, however many requests there are.
    """
    spark = next(iter(dims.values())).sparkSession
    ensure_checkpoint_dir(spark)
    width = max([2, *(len(r.by) for r in requests)])
    accepted, refused = [], []
    for request in requests:
        try:
            needed = needed_dimensions(measures[request.measure].fact, [*request.by, *request.where], dims)
            accepted.append((request, needed))
        except UnreachableError:
            refused.append((request.number, "unreachable"))
    groups = {}
    for fact in {measures[r.measure].fact for r, _ in accepted}:
        own = [(r, n) for r, n in accepted if measures[r.measure].fact == fact]
        keys = sorted({RELATIONSHIPS[fact][d] for _, needed in own for d in needed})
        columns = sorted({c for r, _ in own if (c := measures[r.measure].column)})
        groups[fact] = add_up(facts[fact], keys, columns).checkpoint(eager=True)

    answers = [spark.createDataFrame(refused, "request_id int, status string").select(
        "request_id", *[F.lit(None).cast("string").alias(f"member_{i + 1}") for i in range(width)], F.lit(None).cast("double").alias("value"), "status"
    )]
    for request, _ in accepted:
        measure = measures[request.measure]
        rows = with_attributes(groups[measure.fact], measure.fact, [*request.by, *request.where], dims)
        for attribute, value in request.where.items():
            rows = rows.where(F.col(f"_{attribute}") == F.lit(value))
        members = [F.col(f"_{a}").cast("string").alias(f"member_{i + 1}") for i, a in enumerate(request.by)]
        rest = [F.lit(None).cast("string").alias(f"member_{i + 1}") for i in range(len(members), width)]
        answer = rows.groupBy(*members).agg(measure.value().cast("double").alias("value"))
        if not request.by:  # without groups, no rows still give one
            answer = answer.where(F.col("value").isNotNull())
        answers.append(answer.select(
            F.lit(request.number).alias("request_id"), *[f"member_{i + 1}" for i in range(len(members))], *rest, "value", F.lit("ok").alias("status")))
    return reduce(DataFrame.unionByName, answers)


CUBE_ATTRIBUTES = ("quarter", "weekday", "region_name", "channel_name", "product_name")


def sales_cube(fact: DataFrame, dims: Mapping[str, DataFrame], attributes: Sequence[str] = CUBE_ATTRIBUTES) -> DataFrame:
    """Lines, mean rain and mean sensor distance for every subset of the attributes, subtotals included.

    ``sliced_by`` names the subset, which tells a missing value from a subtotal.
    """
    keys = sorted({RELATIONSHIPS["sales"][d] for d in needed_dimensions("sales", attributes, dims)})
    groups = with_attributes(add_up(fact, keys, ["rain_avg", "distance_km"]), "sales", attributes, dims)
    named = groups.select(*[F.col(f"_{a}").alias(a) for a in attributes], "n_rows", *[f"{k}_{c}" for c in ("rain_avg", "distance_km") for k in ("sum", "n")])
    # added up once more by the names, so that only few rows are repeated for the subsets
    small = named.groupBy(*attributes).agg(*[F.sum(c).alias(c) for c in named.columns if c not in attributes])
    cube = small.cube(*attributes).agg(
        F.grouping_id().alias("_left_out"), *[MEASURES[m].value().alias(m) for m in ("lines", "mean_rain", "mean_distance_km")]
    )
    last = len(attributes) - 1
    used = [F.when(F.getbit("_left_out", F.lit(last - i)) == 0, F.lit(a)) for i, a in enumerate(attributes)]
    return cube.select(F.concat_ws(",", *used).alias("sliced_by"), *attributes, "lines", "mean_rain", "mean_distance_km")
