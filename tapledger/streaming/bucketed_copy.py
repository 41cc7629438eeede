"""An incrementally maintained bucketed copy of a table, for joins with streaming micro-batches.

The card and payment window tables receive new files all day, and rebucketing the whole table each time would cancel
the benefit of bucketing. The copy is therefore a *stack* of layers, each built from a subset of the table's files.
New files are added as a new layer, and replacing or removing a file rebuilds only the layer that contains it.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tapledger.folders import OwnFolder, read_metadata, scratch_scope, write_note
from tapledger.plans.bucketed import BucketedTable, read_bucket_count, write_buckets
from tapledger.sinks.versions import new_version, get_latest_version
from tapledger.sources.tables import (
    Source,
    TableFile,
    read_table_files,
    list_table_files,
)

Files = frozenset[TableFile]

# A layer is merged with the next one unless it is more than this many times as large.
LAYER_RATIO = 2

_FILES_MANIFEST = "_files.json"
_STACK_MANIFEST = "_stack.json"


def plan_layers(existing_layers: Iterable[Files], files: Files) -> list[Files]:
    """Assign a table's files to layers, largest first, reusing ``existing_layers`` where possible.

    Layers of similar size are merged, so both the layer count and the number of times an unchanged file is rebucketed
    grow logarithmically with table size. A table without files has one empty layer.
    """
    retained_layers = [layer & files for layer in existing_layers]
    layers = []
    for layer in filter(None, [*retained_layers, files.difference(*retained_layers)]):
        while layers and _total_bytes(layers[-1]) <= LAYER_RATIO * _total_bytes(layer):
            layer |= layers.pop()
        layers.append(layer)
    return layers or [files]


def _total_bytes(files: Files) -> int:
    return sum(file.n_bytes for file in files)


class BucketedCopy:
    """The ``columns`` of a source table, bucketed by ``key`` and persisted under ``<folder>/<name>`` across runs."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        name: str,
        columns: Callable[[DataFrame], DataFrame],
        key: str,
        folder: str,
    ) -> None:
        self.spark = spark
        self.source = source
        self.name = name
        self.columns = columns
        self.key = key
        self._layer_store = f"{folder}/{name}/layers"
        self._stack_store = f"{folder}/{name}/stacks"
        self._batch, self._layers = self._stored_stack()
        self._table: BucketedTable | None = None
        self._written: dict[str, OwnFolder] = {}

    def for_batch(self, batch_id: int) -> BucketedTable:
        """Return a current snapshot of the table, valid until the next batch requests one.

        A batch replayed after a restart gets the same snapshot as before, so it writes the same rows.
        """
        if batch_id != self._batch:
            plan = plan_layers(
                self._layers, list_table_files(self.spark, self.source, self.name)
            )
            if plan != list(self._layers):
                self._layers, self._table = self._carry_out(plan), None
            self._record(batch_id)
        if self._table is None:
            self._table = BucketedTable(self.spark, *self._layers.values())
        return self._table

    def _stored_stack(self) -> tuple[int | None, dict[Files, str]]:
        """Load the last recorded batch ID, along with the files and folder of each of its layers."""
        if (
            latest_version := get_latest_version(self.spark, self._stack_store)
        ) is None:
            return None, {}
        manifest = read_metadata(self.spark, f"{latest_version.path}/{_STACK_MANIFEST}")
        layers = {}
        for name in manifest["layers"]:
            folder = f"{self._layer_store}/{name}"
            layers[
                frozenset(
                    map(
                        TableFile._make,
                        read_metadata(self.spark, f"{folder}/{_FILES_MANIFEST}")[
                            "files"
                        ],
                    )
                )
            ] = folder
        return manifest["batch"], layers

    def _carry_out(self, plan: list[Files]) -> dict[Files, str]:
        """Write missing layers. The bucket count is recomputed when no layer is reused, so it grows with the table."""
        layer_paths = {
            files: folder for files, folder in self._layers.items() if files in plan
        }
        for files in plan:
            if files not in layer_paths:
                n_buckets = next(
                    (
                        read_bucket_count(self.spark, folder)
                        for folder in layer_paths.values()
                    ),
                    None,
                )
                layer_paths[files] = self._write_layer(files, n_buckets)
        return {files: layer_paths[files] for files in plan}

    def _write_layer(self, files: Files, n_buckets: int | None) -> str:
        df = self.columns(read_table_files(self.spark, self.source, self.name, files))
        with scratch_scope(), new_version(
            self.spark, self._layer_store, "layer"
        ) as folder:
            write_buckets(df, self.key, folder.path, n_buckets)
            write_note(
                self.spark, f"{folder.path}/{_FILES_MANIFEST}", {"files": sorted(files)}
            )
        self._written[folder.path] = folder
        return folder.path

    def _record(self, batch_id: int) -> None:
        """Write the batch's layer manifest, then delete folders this instance wrote that only earlier batches used."""
        layer_names = [folder.rpartition("/")[2] for folder in self._layers.values()]
        with new_version(self.spark, self._stack_store, "stack") as stack_folder:
            write_note(
                self.spark,
                f"{stack_folder.path}/{_STACK_MANIFEST}",
                {"batch": batch_id, "layers": layer_names},
            )
        for path in self._written.keys() - self._layers.values():
            self._written.pop(path).remove()
        self._written[stack_folder.path], self._batch = stack_folder, batch_id
