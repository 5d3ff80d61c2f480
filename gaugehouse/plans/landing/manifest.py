"""Generate missing provenance manifest entries and audit landed files against the manifest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.scalars import first_matching_label
from gaugehouse.operators.frames import union_by_name
from gaugehouse.operators.joins import join_aggregates
from gaugehouse.operators.versions import last_per_key
from gaugehouse.sources.csv_files import read_csv, write_csv
from gaugehouse.sources.folders import publishing
from gaugehouse.sources.landing_zone import open_landing_tables
from gaugehouse.sources.schemas import HELD_FILE, MANIFEST, RAW_FILE
from gaugehouse.sources.workspace import materialize, new_work_folder

# When a file has multiple manifest rows, the last one in this sort order supplies its metadata.
MANIFEST_SORT_COLUMNS = (
    "retrieved_at",
    "source_url",
    "license",
    "data_owner",
    "status",
)


def manifest_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Create a manifest entry, including the SHA-256, for every file with no recorded checksum.

    The entries are written to ``<target>/manifest_additions`` as CSV, then read back and returned.
    """
    target = target or new_work_folder(spark, "manifest")
    tables = open_landing_tables(spark, source, landing, target)
    manifest = tables[MANIFEST]
    ids_with_checksum = (
        manifest.filter(_expected_checksum().isNotNull())
        .select("dataset_id")
        .distinct()
    )
    latest_metadata = last_per_key(
        manifest.drop("sha256"), ["dataset_id"], MANIFEST_SORT_COLUMNS
    )
    entries = (
        compute_file_digests(tables[RAW_FILE])
        .join(ids_with_checksum, "dataset_id", "left_anti")
        .join(
            latest_metadata.withColumn("is_listed", F.lit(True)), "dataset_id", "left"
        )
        .withColumn(
            "status", F.when(F.col("is_listed"), F.col("status")).otherwise("unlisted")
        )
        .select(MANIFEST.columns)
    )
    with publishing(spark, target) as staging_dir:
        write_csv(entries, f"{staging_dir}/manifest_additions")
    return read_csv(spark, f"{target}/manifest_additions", MANIFEST.schema)


def manifest_verify(
    spark: SparkSession, source: str, landing: str | None = None
) -> DataFrame:
    """Audit the landing zone for modified, missing, unlisted and duplicate files.

    If a file in the ``landing`` folder is held back from loading, its verdict is the hold reason.
    """
    tables = open_landing_tables(spark, source, landing)
    digests = materialize(compute_file_digests(tables[RAW_FILE]), "digests")
    originals = digests.groupBy("sha256").agg(F.min("dataset_id").alias("original"))
    verdict_conditions = {
        "unlisted": F.col("entry_count") == 0,
        "file_missing": F.col("sha256").isNull(),
        "verified": F.col("has_match"),
        "mismatch": F.col("has_checksum"),
    }
    held_files = tables[HELD_FILE].select("dataset_id", "reason").distinct()
    landed_files = union_by_name(
        [join_aggregates(digests, originals, ["sha256"]), held_files]
    )
    return verify_manifest_checksums(landed_files, tables[MANIFEST]).select(
        "dataset_id",
        F.coalesce(
            "reason", first_matching_label(verdict_conditions, otherwise="no_checksum")
        ).alias("verdict"),
        "entry_count",
        "byte_count",
        F.nullif("original", "dataset_id").alias("copy_of"),
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Reduce each file to its checksum and size, so file contents are never shuffled."""
    return files.select(
        "dataset_id",
        F.sha2("file_bytes", 256).alias("sha256"),
        F.octet_length("file_bytes").cast("bigint").alias("byte_count"),
    )


def verify_manifest_checksums(digests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare file digests with the manifest checksums, keeping datasets found on either side."""
    expected_checksums = (
        manifest.filter(F.col("dataset_id").isNotNull())
        .groupBy("dataset_id", _expected_checksum().alias("claim"))
        .agg(F.count("*").alias("entries"))
    )
    expected = F.col("claim")
    entry_count = F.col("entries")
    return (
        digests.join(expected_checksums, "dataset_id", "full")
        .groupBy(digests.columns)
        .agg(
            F.coalesce(F.sum(entry_count), F.lit(0)).alias("entry_count"),
            (F.count_if(expected == F.col("sha256")) > 0).alias("has_match"),
            F.bool_or(expected.isNotNull()).alias("has_checksum"),
            F.bool_or(expected.isNull() & entry_count.isNotNull()).alias("has_blank"),
        )
    )


def _expected_checksum() -> Column:
    """Return a manifest row's checksum in lower case, or null if it is blank."""
    return F.nullif(F.lower("sha256"), F.lit(""))
