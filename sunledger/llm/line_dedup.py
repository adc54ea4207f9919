"""Cross-document line deduplication using an LSM-style index of sorted runs of line hashes.

Uses only DataFrame operations. Each run is a Parquet table, bucketed and sorted by hash. A batch is
shuffled into the same buckets and sort-merge anti-joined with each run, so runs are never shuffled.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    flatten,
    length,
    lit,
    md5,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from sunledger.llm.documents import (
    ASCII_WHITESPACE,
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    doc_id_from_key,
    select_keyed_texts,
)
from sunledger.llm.expressions import let, lower_ascii
from sunledger.llm.skew import salted_join, get_shuffle_partitions
from sunledger.sources.folders import (
    ScratchFolder,
    materialize,
    qualify_path,
    read_marker,
    get_shared_folder,
    write_note,
)


class LineIndex:
    """A persistent index that maps each line hash seen so far to the document that owns it.

    The index is stored in ``folder`` and can be reopened by a later job, which inherits its bucket
    count. A versioned manifest is committed after each new run, so an interrupted job leaves the
    previous state intact. Runs that the latest manifest does not reference can be expired.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int, runs_per_level: int = 2
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least 2 runs")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._version = 0
        state = {"buckets": buckets, "levels": [[]]}
        while manifest := read_marker(spark, f"{folder}/manifest-{self._version}"):
            self._version = self._version + 1
            state = json.loads(manifest)
        self.buckets: int = state["buckets"]
        self.levels: list[list[str]] = state["levels"]

    def add(self, lines: DataFrame) -> DataFrame:
        """Insert a batch of ``line_hash, owner`` rows and return the lines not previously indexed.

        Duplicates within the batch keep the largest owner. Adding a batch is idempotent.
        """
        self._compact()
        new_lines = lines.groupBy("line_hash").agg(F.max("owner").alias("owner"))
        for run in self.runs():
            new_lines = new_lines.join(run.hint("merge"), "line_hash", "left_anti")
        self.levels[0].append(self._write(new_lines))
        self._commit()
        return self._read(self.levels[0][-1])

    def runs(self) -> list[DataFrame]:
        """Return the current runs. Line hashes are unique across runs."""
        return [self._read(name) for level in self.levels for name in level]

    def _compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        for depth, level in enumerate(self.levels):
            if len(level) >= self._runs_per_level:
                merged_run = self._write(
                    reduce(DataFrame.union, map(self._read, level))
                )
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged_run)
                level.clear()
                self._commit()

    def _commit(self) -> None:
        state = json.dumps({"buckets": self.buckets, "levels": self.levels})
        write_note(self._spark, f"{self._folder}/manifest-{self._version}", state)
        self._version += 1

    # Spark stores bucketing metadata only in the catalog, so runs use short-lived external tables.
    # Dropping one keeps its files, and a DataFrame already created from it retains the bucketing.

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.repartition(self.buckets, "line_hash").write.format("parquet")
        writer.bucketBy(self.buckets, "line_hash").sortBy("line_hash").saveAsTable(
            name, path=self._path(name)
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _read(self, name: str) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = self._path(name).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} (line_hash binary, owner long) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _path(self, name: str) -> str:
        return qualify_path(self._spark, f"{self._folder}/{name}")


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 3
) -> DataFrame:
    """Remove cross-document duplicate lines; return ``doc_id, text, n_lines, n_dropped`` per row.

    Lines are trimmed and ASCII-lowercased for comparison. A line of at least ``min_chars``
    characters that occurs under at least ``min_documents`` ids is kept only under the largest id.
    Documents are added to a :class:`LineIndex` in ``batches`` batches by descending id; the batch
    count does not affect the result.

    A null or empty text is one empty line, and long texts are not truncated. Rows with the same id
    count as one document, and a null id sorts lowest. Empty input returns no rows, and extra
    columns are ignored.
    """
    texts = select_keyed_texts(docs)
    lines = materialize(hash_lines(texts, min_chars))
    spark = docs.sparkSession
    with ScratchFolder(spark, get_shared_folder(spark)) as folder:
        index = LineIndex(spark, folder, get_shuffle_partitions(docs))
        line_owners = reduce(
            DataFrame.union, map(index.add, _batch_by_owner_desc(lines, batches))
        )
        duplicates = materialize(
            lines.join(line_owners, ["line_hash", "owner"], "left_anti")
        )

    frequent_lines = materialize(
        duplicates.groupBy("line_hash")
        .agg(count_distinct("owner").alias("n_others"))
        .filter(col("n_others") >= min_documents - 1)
    )
    dropped_lines = (
        salted_join(
            duplicates,
            frequent_lines.select("line_hash"),
            ["line_hash"],
            DOC_KEY_COLUMNS,
            frequent_lines,
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("line_no")).alias("dropped"))
    )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return texts.join(dropped_lines, DOC_KEY_COLUMNS, "left").select(
        doc_id_from_key("doc_key").alias("doc_id"),
        let(
            split("text", "\n"),
            lambda lines: _join_lines_excluding(lines, dropped_positions),
        ).alias("text"),
        (regexp_count("text", lit("\n")) + 1).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )


def hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key and ``line_no, line_hash, owner`` per line of sufficient length."""
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE))
    )
    owner = when(col("doc_key") == NULL_ID_SENTINEL, -NULL_ID_SENTINEL).otherwise(
        col("doc_key")
    )
    line_hash = unhex(md5(lower_ascii(col("line"))))
    return (
        texts.select(
            *DOC_KEY_COLUMNS, posexplode(trimmed_lines).alias("line_no", "line")
        )
        .filter(length("line") >= min_chars)
        .select(
            *DOC_KEY_COLUMNS,
            "line_no",
            line_hash.alias("line_hash"),
            owner.alias("owner"),
        )
    )


def _batch_by_owner_desc(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split the lines into roughly equal batches by owner range, in descending owner order."""
    probabilities = [i / batches for i in range(1, batches)]
    quantiles = (
        lines.approxQuantile("owner", probabilities, 0.01) if probabilities else []
    )
    split_points = {
        int(quantile) for quantile in quantiles if abs(quantile) < NULL_ID_SENTINEL
    }
    bounds = [
        NULL_ID_SENTINEL,
        *sorted(split_points, reverse=True),
        -NULL_ID_SENTINEL - 2,
    ]
    return [
        lines.filter(col("owner").between(low + 1, high))
        for high, low in zip(bounds, bounds[1:])
    ]


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    """Concatenate the lines, skipping the sorted ``positions``, in time linear in the text size."""
    lower_bounds = concat(array(lit(-1)), positions)
    upper_bounds = concat(positions, array(size(lines)))
    segments = zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.slice(lines, low + 2, high - low - 1),
    )
    return array_join(flatten(segments), "\n")
