"""Report output. A report maps section names to DataFrames."""

from pyspark.sql import DataFrame

from freightlens.concurrency import map_concurrently
from freightlens.sources.json_files import read_json_records, write_json
from freightlens.workspace import new_scratch_path

Report = dict[str, DataFrame]


def write_report(
    report: Report, output_dir: str | None = None, *, as_json: bool = False
) -> Report:
    """Write each section to ``<output_dir>/<section>`` and return the sections read back.

    Sections are written as Parquet, or as JSON Lines with ``as_json``, overwriting earlier output.
    ``output_dir`` defaults to a new directory in the shared scratch space.
    """
    spark = next(iter(report.values())).sparkSession
    output_dir = output_dir or new_scratch_path(spark, "report")

    def write_section(name: str) -> DataFrame:
        df, path = report[name], f"{output_dir}/{name}"
        if as_json:
            write_json(df, path, mode="overwrite")
            return read_json_records(spark, path, df.schema).drop("json_record")
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    return dict(
        zip(report, map_concurrently(spark, write_section, report), strict=True)
    )
