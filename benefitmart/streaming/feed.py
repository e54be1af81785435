"""File stream source for a landing directory, with helpers to start streaming queries on it."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from benefitmart import storage
from benefitmart.errors import HeaderError, TableError
from benefitmart.operators.batches import (
    RAW_HEADERS,
    SOURCE_FILE,
    canonicalize_headers,
    get_rejected_rows,
)
from benefitmart.operators.local_formats import repair_payments
from benefitmart.rules import Rules
from benefitmart.session import OPEN_FILES_SETTING, configured
from benefitmart.sources.footers import read_footers
from benefitmart.sources.landing import path_contains_any
from benefitmart.tables.catalog import COMPRESSION, describe_table
from benefitmart.workspace import temporary_folder

PAYMENT_SCHEMA = """
    file_id bigint, mes_competencia int, mes_referencia int, uf string, cod_municipio_siafi string,
    nome_municipio string, cpf_favorecido string, nis_favorecido string, nome_favorecido string, valor_parcela double
"""

# Loads a lookup table. Called for every micro-batch so that new entries are picked up.
LookupLoader = Callable[[], DataFrame]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State never expires, so store it off-heap unless the session is configured otherwise.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_QUERY_START_LOCK = Lock()
_PROGRESS_MARKER = "_stream"
_SCHEME_AND_HOST = r"\A[^:/]+:(//[^/]*)?"


@dataclass(frozen=True)
class Feed:
    """The source for one streaming query: a directory into which fully written Parquet files are moved.

    Attributes:
        folder: Landing directory, scanned recursively.
        checkpoint: Checkpoint location for the query's progress and state, on storage shared by all executors.
        files_per_batch: Maximum files per micro-batch, so that a large backlog is committed incrementally.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. By default the query
            processes all available files and then stops.
        state_partitions: Number of state store partitions; defaults to the session's shuffle
            partitions. Spark fixes this on the first run, for the lifetime of the checkpoint.
        schema: Schema of the payment files, using their raw column names. An explicit schema lets a query start on
            an empty directory. Files may omit columns that the query does not use.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 10_000
    interval: str | None = None
    state_partitions: int | None = None
    schema: str = PAYMENT_SCHEMA

    @property
    def quarantine(self) -> str:
        """The directory for rejected rows, partitioned by batch."""
        return storage.join(self.checkpoint, "quarantine")

    def follow_payments(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[DataFrame, int], None],
        table: str,
        rules: Rules,
        output_mode: str = "append",
        also_needs: tuple[str, ...] = (),
    ) -> StreamingQuery:
        """Start or resume a query that applies ``transform`` to payments and passes each result to ``write_batch``.

        A query has only one sink, so results, rejected rows and source file paths are tagged and unioned together.
        """
        payments = self.payments(spark, rules)
        # Spark evaluates the path filter per row, so apply it last, after the more selective filters.
        rejected_df = get_rejected_rows([self._arriving(spark)], rules)
        streams = {
            "result": transform(
                repair_payments(payments) if rules.repair_local_formats else payments
            ),
            "bad": rejected_df.filter(
                self._is_delivery(spark, col("source_file"), rules)
            ),
            "file": self._files(spark, rules),
        }
        tagged_dfs = [
            df.select(lit(kind).alias("kind"), struct("*").alias(kind))
            for kind, df in streams.items()
        ]
        combined_df = (
            tagged_dfs[0]
            .unionByName(tagged_dfs[1], True)
            .unionByName(tagged_dfs[2], True)
        )
        header_pairs = zip(StructType.fromDDL(self.schema).names, payments.columns)
        required_columns = [
            header
            for header, name in header_pairs
            if name in (*RAW_HEADERS, *also_needs)
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _register_batch(spark, table, batch_id)
            with temporary_folder(spark, "batch") as staging_dir:
                with configured(
                    batch_df.sparkSession, {OPEN_FILES_SETTING: str(len(streams) + 1)}
                ):
                    batch_df.write.partitionBy("kind").parquet(staging_dir)
                # Read back with the caller's session, because AQE is disabled in a stateful query's session.
                staged_df = spark.read.schema(batch_df.schema).parquet(
                    storage.escape_glob(staging_dir)
                )
                result_df, quarantine_df, files_df = (
                    staged_df.filter(col("kind") == kind).select(f"{kind}.*")
                    for kind in streams
                )
                _validate_required_columns(
                    spark, _collect_paths(files_df), required_columns
                )
                self.keep_bad_rows(quarantine_df, batch_id)
                write_batch(result_df, batch_id)

        return self._start(
            spark,
            combined_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def follow_files(
        self,
        spark: SparkSession,
        load_files: Callable[[list[str], int], None],
        table: str,
        rules: Rules,
    ) -> StreamingQuery:
        """Start or resume a stateless query where ``load_files`` reads each batch's files with their own schemas."""

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            _register_batch(spark, table, batch_id)
            load_files(_collect_paths(files_df), batch_id)

        return self._start(
            spark, self._files(spark, rules).writeStream.foreachBatch(process_batch)
        )

    def payments(self, spark: SparkSession, rules: Rules) -> DataFrame:
        """Return the payment stream with canonical column names."""
        return canonicalize_headers(
            self._arriving(spark).filter(
                self._is_delivery(spark, col(SOURCE_FILE), rules)
            )
        )

    def keep_bad_rows(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's rejected rows, unless an earlier attempt at the batch already did."""
        spark = rejected_df.sparkSession
        path = storage.join(self.quarantine, f"batch={batch_id}")
        if not storage.exists(spark, path):
            with storage.temporary_folder(
                spark, self.quarantine, "_writing"
            ) as staging_dir:
                rejected_df.write.option("compression", COMPRESSION).parquet(
                    staging_dir
                )
                storage.move(spark, staging_dir, path)

    def _arriving(self, spark: SparkSession, first_rows: bool = False) -> DataFrame:
        """Stream raw rows from all files. Files pruned by a downstream source file filter are never opened."""
        # By default, Spark ignores files with a modification time more than a week older than the newest file's.
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        df = (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(storage.escape_glob(self.folder))
        )
        if first_rows:
            df = df.filter(col("_metadata.row_index") == 0)
        return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))

    def _files(self, spark: SparkSession, rules: Rules) -> DataFrame:
        files_df = self._arriving(spark, first_rows=True).select(SOURCE_FILE)
        return files_df.filter(self._is_delivery(spark, col(SOURCE_FILE), rules))

    def _is_delivery(self, spark: SparkSession, uri: Column, rules: Rules) -> Column:
        """Return whether a file's path, relative to the landing directory, is a Parquet path with no excluded token.

        Spark evaluates this per row, so a fast path accepts ordinary URIs without decoding them.
        """
        # Percent-encoding only lengthens a URI, so this suffix always contains the whole relative path.
        root = re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, self.folder))
        suffix = substr(uri.cast("binary"), lit(len(root))).cast("string")
        is_plain_parquet = (
            uri.endswith(".parquet")
            & ~suffix.contains("%")
            & ~_may_contain_any(suffix, rules.excluded_tokens)
        )
        path = path_below(spark, self.folder, uri)
        return is_plain_parquet | (
            path.rlike(r"(?i)\.parquet(/|\z)")
            & ~path_contains_any(path, rules.excluded_tokens)
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        # Use snapshot checkpoints for availableNow queries, since a changelog is replayed row by row on every restart.
        defaults = {
            **_ROCKSDB_STATE_SETTINGS,
            _CHANGELOG_SETTING: "true" if self.interval else "false",
        }
        with _QUERY_START_LOCK:
            settings = {
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            }
            if self.state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            # A query copies the session configuration when it starts.
            with configured(spark, settings):
                return writer.start()


def path_below(spark: SparkSession, base_dir: str, uri: Column) -> Column:
    """Return a file's URL-decoded path relative to ``base_dir``."""
    depth = (
        re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, base_dir))
        .rstrip("/")
        .count("/")
    )
    encoded_path = regexp_replace(uri, f"{_SCHEME_AND_HOST}(/[^/]*){{{depth}}}", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _may_contain_any(text: Column, tokens: tuple[str, ...]) -> Column:
    """Fast prefilter for :func:`path_contains_any` that matches first characters first. Has no false negatives."""
    if not tokens or "" in tokens:
        return lit("" in tokens)
    first_chars = "".join(re.escape(token[0]) for token in tokens)
    return text.rlike(
        f"(?iu)[{first_chars}](?:{'|'.join(re.escape(token[1:]) for token in tokens)})"
    )


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect a batch's file paths to the driver. The result is bounded by ``files_per_batch``."""
    return sorted(unquote(uri) for (uri,) in files_df.collect())


def _validate_required_columns(
    spark: SparkSession, paths: list[str], required_columns: list[str]
) -> None:
    """Raise if a file lacks a required column. Spark would read it as null, silently losing payments or amounts."""
    for path, footer in zip(paths, read_footers(spark, paths), strict=True):
        file_columns = {name.lower() for name in footer.schema.names}
        if missing := [
            header for header in required_columns if header.lower() not in file_columns
        ]:
            raise HeaderError(
                f"{path} lacks the declared columns {missing}; replace it and start again"
            )


def _register_batch(spark: SparkSession, table: str, batch_id: int) -> None:
    """Record the ID of the batch being written to a table, or raise if a later batch is already recorded."""
    path = storage.join(describe_table(spark, table).location, _PROGRESS_MARKER)
    if storage.read_metadata(spark, path).get("batch", 0) > batch_id:
        raise TableError(
            f"{table} holds batches after {batch_id}, so it belongs to another checkpoint"
        )
    storage.write_metadata(spark, path, {"batch": batch_id})
