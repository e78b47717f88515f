"""Schema discovery across all files of a Parquet table. By default, Spark inspects only one."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmark.sources import folders


def distinct_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """Return the distinct footer schemas in a file, folder or glob, ordered by file URI.

    Above `FEW_FILES` files, footers are compared on the executors and only one URI per schema is
    collected. Spark then infers the schema from that file, so the types match what it will read.
    """
    compare_footers = _make_footer_comparator()
    uris = folders.list_files_if_few(spark, path)
    if uris is None:
        samples = folders.files(spark, path).select("file")
        samples = samples.mapInArrow(compare_footers, "footer string, file string")
        samples = samples.groupBy("footer").agg(F.min("file").alias("file")).toArrow()
    else:
        (samples,) = compare_footers([pa.record_batch({"file": uris})])
    return [
        spark.read.parquet(folders.escape_glob(uri)).schema
        for uri in sorted(samples[1].to_pylist())
    ]


def _make_footer_comparator() -> Callable:
    """Return a nested function, which is pickled by value so executors do not need this library."""

    def deduplicate_by_schema(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        uri_by_footer = {}
        for batch in batches:
            for uri in batch["file"].to_pylist():
                try:
                    schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
                    footer = repr([(field.name, str(field.type)) for field in schema])
                except (OSError, pa.ArrowException):
                    # PyArrow cannot open this file, but Spark might. Treat its schema as distinct.
                    footer = uri
                uri_by_footer[footer] = min(uri, uri_by_footer.get(footer, uri))
        columns = [
            pa.array(list(values), pa.string())
            for values in (uri_by_footer, uri_by_footer.values())
        ]
        yield pa.record_batch(columns, ["footer", "file"])

    return deduplicate_by_schema
