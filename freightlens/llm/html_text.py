"""Extract the main text of web pages using per-site wrapper induction."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import sanitize_text
from freightlens.llm.dom import parse_html
from freightlens.llm.site_evidence import (
    CohortEvidence,
    build_evidence_tables,
    apply_per_cohort,
)
from freightlens.llm.wrappers import extract_main_texts
from freightlens.workspace import materialize

COHORT_PAGES = 256
COHORT_BYTES = 8 << 20

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, cohort_pages: int = COHORT_PAGES, cohort_bytes: int = COHORT_BYTES
) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text is the article's blocks in
    document order, joined by spaces, with character references decoded and whitespace collapsed.
    Menus, headers, footers, sidebars, notices, ads, forms and comments are removed, whether they
    are identified by the markup or by the site's wrapper.

    Large hosts are hash-partitioned into cohorts of up to roughly ``cohort_pages`` pages and
    ``cohort_bytes`` bytes. Cohort statistics are aggregated per host before extraction, which
    requires parsing those pages twice. Every page is therefore evaluated against its whole host, no
    task holds all of a large host's pages, and the output does not depend on the cohorts or the
    input partitioning.

    Null html and pages without an article produce empty text. Pages of any length and depth are
    parsed in full. A page without a host is treated as its own site. Duplicate rows are preserved
    but count once in the statistics, and ties between candidate elements go to the first. Null ids
    are preserved, other columns are ignored, and empty input produces no rows.
    """
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST, 1)).alias("host")
    num_cohorts = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / cohort_bytes
    )
    large_hosts = materialize(
        pages.groupBy(host)
        .agg(F.ceil(num_cohorts).alias("cohorts"))
        .filter("cohorts > 1")
    )
    sanitized = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
        host,
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1)))
    salted = sanitized.join(large_hosts, "host", "left").withColumn(
        "cohort", F.xxhash64("host", salt)
    )
    tables = [
        salted.select(
            "cohort", F.struct("host", "page_id", "url", "html").alias("page")
        )
    ]
    if not large_hosts.isEmpty():
        tables += build_evidence_tables(salted.filter("cohorts > 1"))
    texts = apply_per_cohort(
        tables, _extract_cohort_text, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _extract_cohort_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_counts, has_host, evidence = Counter(), False, CohortEvidence()
    for row in evidence.pages_among(batches):
        has_host = bool(row["host"])
        row_counts[row["page_id"], row["url"], row["html"]] += 1
    distinct_html = sorted({markup for _, _, markup in row_counts})
    if evidence:
        pages = [parse_html(markup) for markup in distinct_html]
        texts = map(evidence.wrapper(pages).main_text, pages)
    else:
        sites = [distinct_html] if has_host else [[markup] for markup in distinct_html]
        texts = (
            text
            for site in sites
            for text in extract_main_texts([parse_html(markup) for markup in site])
        )
    text_by_html = dict(zip(distinct_html, texts, strict=True))

    schema = pa.struct({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    while row_counts:
        rows = [
            (page_id, url, text_by_html[markup]) for page_id, url, markup in row_counts
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
        row_counts -= Counter(row_counts.keys())
