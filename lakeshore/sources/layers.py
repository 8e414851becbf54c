"""Tables that batches of changes rewrite in parts, committed together.

Plain Parquet has no transactions, so nothing that a reader may see is ever overwritten. A batch
writes, per table, one layer with the parts it touched, and then one record that names the valid
layers of all tables. Until that record is complete, readers and a restarted batch see the tables
as they were before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.lake import read_table, write_table
from lakeshore.streaming.state import VersionedTable

PART = "_part"


@dataclass(frozen=True)
class Layer:
    """Rows written by one version. `parts` are those still valid; None means all that no later
    layer holds. `batches` is the number of batches merged into it."""

    version: int
    batches: int
    parts: frozenset[int] | None


class LayeredTables:
    """A set of tables whose rows carry the number of their part in the column `_part`.

    Parts are few (calendar days, hash buckets, plans), so the record of each table is small.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.record = VersionedTable(f"{folder}/record")
        self.version = self.record.latest(spark)
        self.layers: dict[str, list[Layer]] = {}
        if self.version is not None:
            self._load()

    def _load(self) -> None:
        rows = self.record.read(self.spark, self.version).orderBy("table_name", "version").collect()
        for r in rows:
            parts = None if r["parts"] is None else frozenset(r["parts"])
            self.layers.setdefault(r["table_name"], []).append(Layer(r["version"], r["batches"], parts))

    def _path(self, table: str, version: int) -> str:
        return f"{self.folder}/{table}/layer={version}"

    def _rows(self, table: str, layer: Layer, wanted: set[int] | None) -> DataFrame:
        """The valid rows of one layer, of the wanted parts only."""
        rows = read_table(self.spark, self._path(table, layer.version))
        if layer.parts is not None:
            return rows.where(F.col(PART).isin(list(layer.parts if wanted is None else layer.parts & wanted)))
        later = set().union(*(x.parts for x in self.layers[table] if x.parts is not None))
        if wanted is not None:
            return rows.where(F.col(PART).isin(list(wanted - later)))
        return rows.where(~F.col(PART).isin(list(later))) if later else rows

    def read(self, table: str, parts: set[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts, as the last `replace` left them."""
        out = None
        for layer in self.layers[table]:
            if out is None or parts is None or layer.parts & parts:
                rows = self._rows(table, layer, parts)
                out = rows if out is None else out.unionByName(rows)
        return out

    def create(self, table: str, rows: DataFrame) -> None:
        """Write a table in full."""
        write_table(rows.sortWithinPartitions(PART), self._path(table, 0))
        self.layers[table] = [Layer(0, 0, None)]

    def replace(self, table: str, rows: DataFrame, parts: set[int], version: int) -> None:
        """Put `rows` in place of everything that the given parts hold. No parts, no write.

        The new layer takes in earlier ones that hold no more batches than itself. So a table
        has few layers after many batches, and a row is copied again only each time the number
        of batches has doubled.
        """
        if not parts:
            return
        parts, batches = frozenset(parts), 1
        layers = [x if x.parts is None else Layer(x.version, x.batches, x.parts - parts)
                  for x in self.layers[table]]
        while layers[-1].parts is not None and layers[-1].batches <= batches:
            merged = layers.pop()
            if merged.parts:
                rows = rows.unionByName(self._rows(table, merged, None))
            parts, batches = parts | merged.parts, batches + merged.batches
        write_table(rows.sortWithinPartitions(PART), self._path(table, version))
        self.layers[table] = [*layers, Layer(version, batches, parts)]

    def commit(self, version: int) -> None:
        """Make all that was written since the last commit valid at once."""
        rows = [(table, x.version, x.batches, None if x.parts is None else sorted(x.parts))
                for table, layers in self.layers.items() for x in layers]
        record = self.spark.createDataFrame(
            rows, "table_name string, version long, batches long, parts array<int>")
        self.record.write(record.coalesce(1), version)
        self.version = version
