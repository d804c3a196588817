"""The site's stored tables, updated incrementally with each delivery.

Each version of the store has a manifest listing the folders of each table. A delivery writes new folders and then
publishes a new version, so all tables are updated atomically and the append-only logs are never rewritten.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.coded import TOKEN_KINDS
from cohortcast.operators import decoding
from cohortcast.operators.joins import latest_per_key, union_tagged
from cohortcast.operators.ranking import with_file_row_number, with_row_number
from cohortcast.runtime import parallel_map, create_local_df
from cohortcast.sources import delivery
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

STORE = "site"
QUARANTINE = "quarantine"
VECTOR_SOURCES = tuple(TOKEN_KINDS.values())
# These sources are upserted by key. The others are append-only logs.
UPSERT_KEYS = {"questions": "qid", "members": "uid"} | dict.fromkeys(
    VECTOR_SOURCES, "id"
)
AUDIT_COLUMNS = ("n_lines", "n_rejected", "n_replaced", "n_before", "n_after", "n_null")


@dataclass(frozen=True)
class DeliveryFiles:
    """Path to each source's headerless TSV file or folder, under any name. None means the source has no data."""

    invites: str | None = None
    invites_eval: str | None = None
    questions: str | None = None
    answers: str | None = None
    members: str | None = None
    char: str | None = None
    word: str | None = None
    topic: str | None = None


def read_stored_table(workspace: Workspace, table: str) -> DataFrame:
    """Read a source's table, or the ``quarantine`` table of rejected lines, as of the last committed delivery."""
    return workspace.spark.read.parquet(*workspace.notes(STORE)["folders"][table])


def _read_numbered_lines(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return create_local_df(spark, [], "line string, line_id bigint")
    return with_file_row_number(
        spark.read.text(path, lineSep="\n"), "line_id", start=1
    ).toDF("line", "line_id")


def _parse_delivery_rows(lines: DataFrame, source: str) -> DataFrame:
    if source not in VECTOR_SOURCES:
        return delivery.accepted_rows(delivery.validate_lines(lines), source)
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t", 2)
    raw = lines.select(
        "line_id", fields[0].alias("id"), F.get(fields, 1).alias("embed")
    )
    return decoding.token_vectors(raw, keep=["line_id"])


def _load_source(
    spark: SparkSession, source: str, lines: DataFrame, folders: list[str], folder: str
) -> tuple:
    """Upsert or append one source, writing to a new ``folder``. Return the table's folders and an audit row."""
    existing = spark.read.parquet(*folders)
    rows = _parse_delivery_rows(lines, source)
    n_replaced = 0
    n_lines = lines.count()
    n_accepted = rows.count()
    n_before = existing.count()
    if key := UPSERT_KEYS.get(source):
        changes = latest_per_key(rows, key, "line_id").drop("line_id")
        n_replaced = existing.join(changes, key, "semi").count()
        rows = existing.join(changes, key, "anti").unionByName(changes)
        folders = []
    elif "row_id" in existing.columns:
        max_row_id = existing.agg(F.max("row_id")).first()[0] or 0
        rows = with_row_number(rows, ["line_id"], name="row_id", start=max_row_id + 1)
        rows.select("row_id", "line_id").write.parquet(f"{folder}_lines")
    rows.select(*existing.columns).write.parquet(folder)
    null_count = sum(F.count_if(F.isnull(name)) for name in existing.columns)
    n_after, n_null = (
        spark.read.parquet(*folders, folder).agg(F.count("*"), null_count).first()
    )
    return [*folders, folder], (
        source,
        n_lines,
        n_lines - n_accepted,
        n_replaced,
        n_before,
        n_after,
        n_null,
    )


def read_delivery(spark: SparkSession, files: DeliveryFiles) -> DataFrame:
    """Read all delivery files as ``file_name`` (the source), ``line`` and ``line_id`` (the line number)."""
    paths = asdict(files)
    line_dfs = parallel_map(
        spark, lambda path: _read_numbered_lines(spark, path), paths.values()
    )
    return union_tagged(dict(zip(paths, line_dfs)), "file_name")


def delivered_invitations(
    workspace: Workspace, delivery_id: str, source: str
) -> DataFrame:
    """Return the rows that a delivery appended to the given invitation log, with their ``line_id``."""
    folder = f"{workspace.notes(STORE)['deliveries'][delivery_id]}/{source}"
    reader = workspace.spark.read
    return reader.parquet(folder).join(reader.parquet(f"{folder}_lines"), "row_id")


def load_lines(workspace: Workspace, input_dir: str, lines: DataFrame) -> str:
    """Load a delivery's lines unless already loaded, and return the delivery id (its content hash)."""
    spark, lines = workspace.spark, lines.select("file_name", "line", "line_id")
    manifest = (
        workspace.notes(STORE)
        if workspace.has(STORE)
        else {"folders": {QUARANTINE: []}, "accounts": {}}
    )
    content_hash = str(
        lines.agg(F.sum(F.xxhash64(*lines.columns).cast("decimal(38, 0)"))).first()[0]
    )

    def load_all(version_dir: str) -> None:
        def load(source: str) -> tuple:
            source_lines = lines.filter(F.col("file_name") == source)
            folders = manifest["folders"].get(source)
            if not folders:
                is_vector = source in VECTOR_SOURCES
                folders = [f"{version_dir}/initial/{source}"]
                initial = (
                    _parse_delivery_rows(source_lines, source).limit(0)
                    if is_vector
                    else read_table(spark, input_dir, source)
                )
                initial.drop("line_id").write.parquet(*folders)
            manifest["folders"][source], audit_row = _load_source(
                spark, source, source_lines, folders, f"{version_dir}/{source}"
            )
            return audit_row

        manifest["accounts"][content_hash] = parallel_map(
            spark, load, asdict(DeliveryFiles())
        )
        manifest.setdefault("deliveries", {})[content_hash] = version_dir
        validated = delivery.validate_lines(
            lines.filter(~F.col("file_name").isin(*VECTOR_SOURCES))
        )
        manifest["folders"][QUARANTINE].append(f"{version_dir}/{QUARANTINE}")
        delivery.rejected_lines(validated).write.parquet(
            manifest["folders"][QUARANTINE][-1]
        )

    if content_hash not in manifest["accounts"]:
        workspace.publish(STORE, load_all, manifest)
    return content_hash


def load_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: DeliveryFiles = DeliveryFiles(),
) -> DataFrame:
    """Load a delivery into the stored tables and return audit counts for each source.

    The first run bootstraps from the input tables. Invitations are appended with new row ids, and answers as is.
    Questions, members and vectors are upserted, keeping the last line per id. Rejected lines are quarantined.
    Deliveries are identified by content hash, so loading is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    delivery_id = load_lines(workspace, input_dir, read_delivery(spark, files))
    schema = ", ".join(["source string", *(f"{name} bigint" for name in AUDIT_COLUMNS)])
    return create_local_df(
        spark, workspace.notes(STORE)["accounts"][delivery_id], schema
    )


JOBS = (load_delivery,)
