"""Random tokenization through a token vault, and its inverse.

The vault holds one row (field, original_value, token, created_at) per field and
value.  Its rows lie in hash buckets of both, so looking up a batch moves only the
batch's distinct values, and each run reads the vault once: values that have a token
get it, the others get a new one, which is stored before any token is returned.

A value can never receive two tokens.  A writer's rows count only from the version
that names them, and a version is accepted only if the vault has not changed since
the writer read it; a writer that was paused and overtaken looks its values up again.
A lock file keeps writers from doing such work in vain.

New tokens are derived from an HMAC under a one-off random secret: they are
random to anyone without the secret, yet a recomputed partition within the run
mints the same token, so lost executors cannot fork the vault.
"""

from __future__ import annotations

import contextlib
import logging
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.functions.crypto import blank_to_null, minted_token, new_minting_secret
from privlytics.operators.anonymize import DEFAULT_METHODS, anonymize_by_type
from privlytics.operators.policy import FieldRule, apply_policy, effective_type
from privlytics.schemas import TOKEN_VAULT
from privlytics.session import fresh_path
from privlytics.sources.versions import Overtaken, Version, VersionedTables, create_file, digest, hadoop_path, read_file

LOCK_NAME = "_writer.lock"
LEASE_SECONDS = 120.0
TABLE = "token_vault"
COLUMNS = [f.name for f in TOKEN_VAULT.fields]
KEY = ["field", "original_value"]


class VaultBusy(RuntimeError):
    """Another writer holds the vault."""


def vault_exists(spark: SparkSession, vault_path: str) -> bool:
    """Whether a vault has been created at ``vault_path``."""
    return TABLE in VersionedTables(spark, vault_path).latest().tables


@contextlib.contextmanager
def writer_lock(spark: SparkSession, vault_path: str, lease: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold the vault's lock file, which names its owner.

    The holder renews the file's time while it works.  A lock that has not been
    renewed for ``lease`` seconds belonged to a job that died or hangs; the next writer
    moves it aside and takes over.  Only the owner removes its lock.
    """
    path, owner = f"{vault_path.rstrip('/')}/{LOCK_NAME}", uuid.uuid4().hex
    lock, fs = hadoop_path(spark, path)

    def expired(p) -> bool:
        return time.time() - fs.getFileStatus(p).getModificationTime() / 1000 > lease

    if not create_file(spark, path, owner):
        busy = VaultBusy(f"the vault at {vault_path} is being written by another job")
        if not expired(lock):
            raise busy
        aside, _ = hadoop_path(spark, f"{path}.left-{owner}")
        if not fs.rename(lock, aside):
            raise busy
        if not expired(aside):  # another writer took over first, and this is its lock
            fs.rename(aside, lock)
            raise busy
        if not create_file(spark, path, owner):
            raise busy
    done = threading.Event()

    def renew() -> None:
        while not done.wait(lease / 4):
            try:
                fs.setTimes(lock, int(time.time() * 1000), -1)
            except Py4JJavaError as error:  # tried again next time; losing the lock costs work, not correctness
                logging.getLogger(__name__).warning("the lock of %s was not renewed: %s", vault_path, error.java_exception)

    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        done.set()
        renewal.join()
        if fs.exists(lock) and read_file(spark, path) == owner:
            fs.delete(lock, False)


def _catalog_table(spark: SparkSession, folder: str) -> str:
    """The catalog's name for the bucketed rows in ``folder``, whose name ends with the number of buckets.

    Spark knows the buckets of files only through a catalog table, so each session names the folder once.
    """
    name = f"token_vault_{digest(folder)}"
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({', '.join(f"{f.name} {f.dataType.simpleString()}" for f in TOKEN_VAULT.fields)}, part STRING)
        USING parquet PARTITIONED BY (part) CLUSTERED BY ({', '.join(KEY)}) SORTED BY ({', '.join(KEY)})
        INTO {folder.rsplit('_', 1)[1]} BUCKETS LOCATION '{place}'""")
    return name


def store_rows(rows: DataFrame, vault_path: str, buckets: int | None = None) -> str:
    """Write vault rows to a new part of the vault's buckets and return its folder; no version names it yet."""
    spark = rows.sparkSession
    held = VersionedTables(spark, vault_path).latest().tables.get(TABLE)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = held[0].rsplit("/", 1)[0] if held else f"{vault_path.rstrip('/')}/{TABLE}_{buckets}"
    name = uuid.uuid4().hex
    rows.select(*COLUMNS, F.lit(name).alias("part")).repartition(int(folder.rsplit("_", 1)[1]), *KEY).write.insertInto(
        _catalog_table(spark, folder))
    return f"{folder}/part={name}"


def init_vault(spark: SparkSession, vault_path: str, seed: DataFrame | None = None, buckets: int | None = None) -> None:
    """Create a vault at ``vault_path``, optionally with the rows of ``seed``.

    It gets as many buckets as the session has shuffle partitions, or ``buckets``.
    """
    tables = VersionedTables(spark, vault_path)
    base = tables.latest()
    if TABLE in base.tables:
        raise FileExistsError(f"there is a vault at {vault_path}")
    rows = seed if seed is not None else spark.createDataFrame([], TOKEN_VAULT)
    tables.commit(base, replace={TABLE: store_rows(rows, vault_path, buckets)})


def read_vault(spark: SparkSession, vault_path: str, version: Version | None = None) -> DataFrame:
    """The vault's rows, by default the newest version's."""
    parts = (version or VersionedTables(spark, vault_path).latest()).tables[TABLE]
    name = _catalog_table(spark, parts[0].rsplit("/", 1)[0])
    spark.catalog.recoverPartitions(name)  # parts that other sessions have written
    return spark.table(name).where(F.col("part").isin([p.rsplit("=", 1)[1] for p in parts])).select(*COLUMNS)


def compact_vault(spark: SparkSession, vault_path: str) -> None:
    """Write all parts of the vault into one, for quicker reading after many small additions."""
    tables = VersionedTables(spark, vault_path)
    with writer_lock(spark, vault_path):
        base = tables.latest()
        tables.commit(base, replace={TABLE: store_rows(read_vault(spark, vault_path, base), vault_path)})


def distinct_values(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Distinct (field, original_value) of the listed columns; NULL and '' are skipped."""
    parts = [
        df.select(F.lit(field).alias("field"), blank_to_null(F.col(col)).alias("original_value"))
        for col, field in fields.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("original_value").isNotNull()).distinct()


def resolve_tokens(spark: SparkSession, values: DataFrame, vault_path: str, secret: bytes | None = None) -> tuple[DataFrame, int]:
    """The token of every distinct (field, original_value) in ``values``, and how many are new.

    New tokens are in the vault when this returns.  The returned table (``field``,
    ``original_value``, ``token``) holds the batch's values only.  Safe to repeat: a
    second call finds every value and stores nothing.
    """
    secret = secret or new_minting_secret()
    tables = VersionedTables(spark, vault_path)
    with writer_lock(spark, vault_path):
        while True:
            base, folder = tables.latest(), fresh_path(spark, "batch-tokens")
            known = read_vault(spark, vault_path, base).select(*KEY, "token")
            is_new = F.col("token").isNull()
            values.join(known, KEY, "left").select(
                *KEY, F.coalesce("token", minted_token(F.col("field"), F.col("original_value"), secret)).alias("token"),
                F.when(is_new, F.current_timestamp()).alias("created_at")).write.parquet(folder)
            resolved = spark.read.parquet(folder)
            fresh = resolved.where(F.col("created_at").isNotNull())
            added = fresh.count()
            if not added:
                return resolved.drop("created_at"), 0
            with contextlib.suppress(Overtaken):
                tables.commit(base, append={TABLE: store_rows(fresh, vault_path)}, read=[TABLE])
                return resolved.drop("created_at"), added


def add_missing_tokens(spark: SparkSession, values: DataFrame, vault_path: str, secret: bytes | None = None) -> int:
    """Store tokens for (field, value) pairs absent from the vault and return how many."""
    return resolve_tokens(spark, values, vault_path, secret)[1]


def lookup_tokens(df: DataFrame, fields: Mapping[str, str], tokens: DataFrame,
                  suffix: str = "_token") -> DataFrame:
    """Add ``<column><suffix>`` holding each listed column's token (NULL for NULL or '').

    ``tokens`` is the vault or what :func:`resolve_tokens` returned for the values.  The
    tokens are hashed, not both sides sorted: a task then holds its share of the distinct
    values, and the rows of a very frequent one only pass through.
    """
    out = df
    for col, field in fields.items():
        entries = tokens.filter(F.col("field") == field).select(
            F.col("original_value").alias(f"_v_{col}"), F.col("token").alias(col + suffix)
        ).hint("shuffle_hash")
        out = out.join(entries, blank_to_null(out[col]) == entries[f"_v_{col}"], "left").drop(f"_v_{col}")
    return out


def tokenize_with_vault(
    spark: SparkSession, df: DataFrame, fields: Mapping[str, str], vault_path: str, secret: bytes | None = None,
) -> DataFrame:
    """Replace values by vault tokens, reusing stored ones and storing new ones first.

    ``fields`` maps each column to its vault namespace.  The returned frame has
    the input columns and ``<column>_token`` beside each listed column.
    """
    return lookup_tokens(df, fields, resolve_tokens(spark, distinct_values(df, fields), vault_path, secret)[0])


def tokenized_by_type(columns: Iterable[str], types: Mapping[str, str], methods: Mapping[str, str] | None = None) -> dict[str, str]:
    """The columns whose type (or own method) asks for a token, with the vault's field for each."""
    return {c: t for c, t in types.items()
            if c in columns and ((methods or {}).get(c) or DEFAULT_METHODS.get(t, "hash")) == "tokenize"}


def tokenized_by_policy(columns: Iterable[str], rules: Iterable[FieldRule]) -> dict[str, str]:
    """The columns whose rule asks for a token, with the vault's field for each."""
    return {r.field_name: effective_type(r) or r.field_name for r in rules if r.method == "tokenize" and r.field_name in columns}


def _tokens_in_place(df: DataFrame, fields: Mapping[str, str], tokens: DataFrame) -> DataFrame:
    """``df`` with the listed columns holding their tokens."""
    out = lookup_tokens(df, fields, tokens)
    return out.select(*[F.col(f"{c}_token").alias(c) if c in fields else F.col(c) for c in df.columns])


def anonymize_by_type_reversibly(spark: SparkSession, df: DataFrame, types: Mapping[str, str], key: str | bytes,
                                 vault_path: str, methods: Mapping[str, str] | None = None, tokens: DataFrame | None = None) -> DataFrame:
    """:func:`~privlytics.operators.anonymize.anonymize_by_type` with vault tokens for tokenized columns.

    Each type is a field of the vault, so :func:`detokenize` can restore the values.
    ``tokens`` may hold the values' tokens already, if several tables share one lookup.
    """
    fields = tokenized_by_type(df.columns, types, methods)
    if fields:
        tokens = tokens or resolve_tokens(spark, distinct_values(df, fields), vault_path)[0]
        df = _tokens_in_place(df, fields, tokens)
    return anonymize_by_type(df, {c: t for c, t in types.items() if c not in fields}, key, methods)


def apply_policy_reversibly(spark: SparkSession, df: DataFrame, rules: Iterable[FieldRule], key: str | bytes,
                            vault_path: str, tokens: DataFrame | None = None) -> DataFrame:
    """:func:`~privlytics.operators.policy.apply_policy` with vault tokens for tokenized fields.

    ``tokens`` is as in :func:`anonymize_by_type_reversibly`.
    """
    rules = list(rules)
    fields = tokenized_by_policy(df.columns, rules)
    if fields:
        tokens = tokens or resolve_tokens(spark, distinct_values(df, fields), vault_path)[0]
        df = _tokens_in_place(df, fields, tokens)
    return apply_policy(df, [r for r in rules if r.field_name not in fields], key)


def detokenize(df: DataFrame, tokens: Mapping[str, tuple[str, str]], vault: DataFrame) -> DataFrame:
    """Restore tokenized values.  ``tokens`` maps a token column to (field, output column).

    A token absent from that field's entries, or NULL, gives NULL.
    """
    out = df
    for col, (field, target) in tokens.items():
        entries = vault.filter(F.col("field") == field).select(
            F.col("token").alias(f"_t_{col}"), F.col("original_value").alias(target)
        )
        out = out.join(entries, out[col] == entries[f"_t_{col}"], "left").drop(f"_t_{col}")
    return out


def vault_growth(vault: DataFrame) -> DataFrame:
    """Tokens minted per UTC day and field namespace, to watch the vault grow."""
    return vault.groupBy(F.to_date("created_at").alias("day"), "field").agg(
        F.count(F.lit(1)).alias("tokens"))
