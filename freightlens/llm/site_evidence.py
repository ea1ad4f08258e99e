"""Induce a single wrapper for a host whose pages are partitioned into cohorts.

Pages are reduced to outlines without their text. Three host-level aggregations follow, each
depending on the previous one: page counts per shape select the layouts, page counts per slot and
text identify the constant texts, and character counts per slot give the slot weights. Each cohort
receives only the totals for its own layouts and slots, as rows with one of the ``EVIDENCE_TABLES``
columns set.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.dom import Node, from_outline, parse_html, to_outline
from freightlens.llm.tree_matching import Matcher
from freightlens.llm.wrappers import (
    MIN_CONSTANT_RATIO,
    MIN_CONSTANT_PAGES,
    WEIGHT_FIELDS,
    Wrapper,
    choose_model,
)
from freightlens.workspace import materialize_and_release

EVIDENCE_TABLES = ("layout", "constant", "weight")


class CohortEvidence:
    """Host-level aggregates that apply to the pages of one cohort."""

    def __init__(self) -> None:
        self._rows: dict[str, list[dict]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._rows["layout"])

    def pages_among(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each non-null ``page`` in a cohort's batches, storing evidence rows as they are read."""
        for batch in batches:
            for name in set(EVIDENCE_TABLES).intersection(batch.schema.names):
                self._rows[name] += batch[name].drop_null().to_pylist()
            yield from batch["page"].drop_null().to_pylist()

    def wrapper(self, pages: Iterable[Node]) -> Wrapper:
        """Build the host's wrapper for the cohort's pages from the evidence collected so far."""
        matcher, layouts = Matcher(), {}
        for row in self._rows["layout"]:
            layouts |= dict.fromkeys(
                row["shapes"], matcher.shape(from_outline(row["outline"]))
            )
        wrapper = Wrapper(pages, layouts, matcher)
        wrapper.constants = {
            (c["slot"], c["text"]): c["holders"] for c in self._rows["constant"]
        }
        wrapper.set_weights(self._rows["weight"])
        return wrapper


def build_evidence_tables(pages: DataFrame) -> list[DataFrame]:
    """Build the per-cohort ``EVIDENCE_TABLES`` from rows of ``host``, ``cohort`` and ``html``."""
    outlines = materialize_and_release(_build_outlines(pages))
    cohort_pages = outlines.select(
        "cohort", F.struct("host", "outline", "is_counted").alias("page")
    )
    layouts = materialize_and_release(_assign_layouts(outlines))
    constants = materialize_and_release(_find_constant_texts([cohort_pages, layouts]))
    return [
        layouts,
        constants,
        materialize_and_release(
            _aggregate_slot_weights([cohort_pages, layouts, constants])
        ),
    ]


def apply_per_cohort(tables: list[DataFrame], func: Callable, schema: str) -> DataFrame:
    """Union the tables by column name and apply ``func`` to each ``cohort`` group."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined_df.groupBy("cohort").applyInArrow(func, schema)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return one outline per distinct page and cohort, with ``is_counted`` set in only one cohort."""
    return (
        pages.select("host", "cohort", F.unhex(F.md5("html")).alias("copy"), "html")
        .mapInArrow(
            _parse_outlines,
            "host string, cohort long, copy binary, shape long, outline string",
        )
        .groupBy("host", "copy", "shape", "outline")
        .agg(F.sort_array(F.collect_set("cohort")).alias("cohorts"))
        .select(
            "host", "shape", "outline", F.posexplode("cohorts").alias("rank", "cohort")
        )
        .select(
            "host",
            "cohort",
            "shape",
            "outline",
            (F.col("rank") == 0).alias("is_counted"),
        )
    )


def _assign_layouts(outlines: DataFrame) -> DataFrame:
    shapes = (
        outlines.filter("is_counted")
        .groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.min_by("outline", F.length("outline")).alias("outline"),
        )
    )
    models = (
        shapes.repartition("host")
        .sortWithinPartitions("host", F.desc("pages"), "shape")
        .mapInArrow(_choose_models, "host string, shape long, model long")
    )
    return (
        outlines.select("host", "cohort", "shape")
        .distinct()
        .join(models, ["host", "shape"])
        .groupBy("host", "cohort", "model")
        .agg(F.collect_list("shape").alias("shapes"))
        .join(shapes.withColumnRenamed("shape", "model"), ["host", "model"])
        .select("cohort", F.struct("shapes", "outline").alias("layout"))
    )


def _find_constant_texts(tables: list[DataFrame]) -> DataFrame:
    schema = "host string, cohort long, slot long, text long, pages long"
    counts = materialize_and_release(
        apply_per_cohort(tables, _count_slot_texts, schema)
    )
    slot_counts = counts.filter("text IS NULL")
    constants = (
        counts.filter("text IS NOT NULL")
        .groupBy("host", "slot", "text")
        .agg(F.sum("pages").alias("holders"))
        .filter(F.col("holders") >= MIN_CONSTANT_PAGES)
        .join(
            slot_counts.groupBy("host", "slot").agg(F.sum("pages").alias("pages")),
            ["host", "slot"],
        )
        .filter(F.col("holders") >= MIN_CONSTANT_RATIO * F.col("pages"))
    )
    return (
        slot_counts.select("host", "cohort", "slot")
        .join(constants, ["host", "slot"])
        .select("cohort", F.struct("slot", "text", "holders").alias("constant"))
    )


def _aggregate_slot_weights(tables: list[DataFrame]) -> DataFrame:
    schema = "host string, cohort long, slot long, " + ", ".join(
        f"{w} long" for w in WEIGHT_FIELDS
    )
    cohort_weights = materialize_and_release(apply_per_cohort(tables, _weigh, schema))
    host_weights = cohort_weights.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in WEIGHT_FIELDS)
    )
    return (
        cohort_weights.select("host", "cohort", "slot")
        .join(host_weights, ["host", "slot"])
        .select("cohort", F.struct("slot", *WEIGHT_FIELDS).alias("weight"))
    )


def _parse_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, outlines = [], []
        for html in batch["html"]:
            page = parse_html(html.as_py())
            shapes.append(Matcher().shape(page).key)
            outlines.append(to_outline(page))
        batch_with_shapes = batch.drop_columns("html").append_column(
            "shape", pa.array(shapes, pa.int64())
        )
        yield batch_with_shapes.append_column(
            "outline", pa.array(outlines, pa.string())
        )


def _choose_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a layout model to each shape, keeping only the current host's models in memory.

    Expects shapes sorted by host, most frequent first.
    """
    current_host, models = None, []
    for batch in batches:
        model_keys = []
        for host, outline in zip(batch["host"].to_pylist(), batch["outline"]):
            if host != current_host:
                current_host, models = host, []
            matcher = Matcher()
            shape = matcher.shape(from_outline(outline.as_py()))
            model_keys.append(choose_model(shape, models, matcher).key)
        yield batch.select(["host", "shape"]).append_column(
            "model", pa.array(model_keys, pa.int64())
        )


def _count_slot_texts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    host, wrapper, counted_pages = _align_cohort(batches)
    rows = [
        (*slot_and_text, page_count)
        for slot_and_text, page_count in wrapper.count(counted_pages).items()
    ]
    yield _to_record_batch(host, key[0], rows, ["slot", "text", "pages"])


def _weigh(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    host, wrapper, counted_pages = _align_cohort(batches)
    wrapper.weigh(counted_pages)
    yield _to_record_batch(
        host, key[0], list(wrapper.weights()), ["slot", *WEIGHT_FIELDS]
    )


def _align_cohort(batches: Iterator[pa.RecordBatch]) -> tuple[str, Wrapper, list[Node]]:
    """Return a cohort's host, the wrapper built from its outlines, and its ``is_counted`` pages."""
    evidence = CohortEvidence()
    rows = list(evidence.pages_among(batches))
    pages = [from_outline(row["outline"]) for row in rows]
    counted_pages = [page for page, row in zip(pages, rows) if row["is_counted"]]
    return rows[0]["host"], evidence.wrapper(pages), counted_pages


def _to_record_batch(
    host: str, cohort: pa.Scalar, rows: list, column_names: list[str]
) -> pa.RecordBatch:
    value_arrays = pa.array(
        rows, pa.struct(dict.fromkeys(column_names, pa.int64()))
    ).flatten()
    key_arrays = [pa.repeat(host, len(rows)), pa.repeat(cohort, len(rows))]
    return pa.record_batch(
        [*key_arrays, *value_arrays], names=["host", "cohort", *column_names]
    )
