"""Dense neural network fraud model, trained in parallel with parameter averaging.

In each epoch, every shard of the training data runs one pass from the same weights, and the results
are averaged. An epoch is a single Spark job over a checkpoint, so losing an executor only reruns
its tasks. Spark ML's multilayer perceptron isn't used because it doesn't support class weights
and can't be monitored or stopped between epochs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.scores import SEED, sigmoid
from fraudsieve.functions.vectors import to_list_array, to_matrix, vector
from fraudsieve.models import dense
from fraudsieve.models.fitting import train_with_early_stopping, sample_training_rows
from fraudsieve.operators.attribution import unpack_explanation
from fraudsieve.operators.scaling import Scaler
from fraudsieve.session import cached, collect_at_most, log, create_small_dataframe
from fraudsieve.sources.tables import require_columns
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import checkpointed

LEARNING_CURVE_COLUMNS = tuple(
    f"{split}_{metric}"
    for metric in ("loss", "auc", "precision", "recall")
    for split in ("train", "val")
)

# Each shard returns about 1 MB to the driver per epoch.
MAX_SHARDS = 256
MAX_INPUTS = 10_000


@dataclass(frozen=True)
class NetworkConfig:
    """Training settings. The same settings and data produce the same network on any number of cores.

    The network is fitted on up to about ``max_rows`` training rows, hash-partitioned by key into
    ``shards`` partitions. Scaling, learning curves and early stopping use the unsampled data.
    """

    max_epochs: int = 100
    patience: int = 15
    max_rows: int = 200_000
    shards: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.patience, self.max_rows) < 1
            or not 0 < self.shards <= MAX_SHARDS
        ):
            raise ValueError(
                f"epochs, patience and rows must be positive, and the shards 1 to {MAX_SHARDS}"
            )


@dataclass(frozen=True)
class Network:
    """A trained network: double-precision weights and the scaler for its inputs."""

    weights: np.ndarray
    scaler: Scaler

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], settings: NetworkConfig
    ) -> tuple[Network, DataFrame]:
        """Train on the 'train' split with balanced class weights. ``rows`` should be materialized.

        Returns the network from the epoch with the best ROC AUC on 'val', and the learning curves. The
        training loss is the class-weighted objective being minimised; the validation loss is an unweighted mean.
        """
        train_df = rows.filter("split = 'train'")
        scaler = Scaler.fit(train_df, features)
        sample_df = sample_training_rows(
            train_df,
            _scaled_input_vector(scaler, "float"),
            settings.max_rows,
            balanced=True,
        )
        with cached(
            checkpointed(
                sample_df.repartition(settings.shards, "order").sortWithinPartitions(
                    "order"
                )
            )
        ) as sharded_df:
            epoch_weights = _iter_epoch_weights(
                sharded_df, dense.initialise_weights(len(features), SEED)
            )
            snapshots, train_metrics, val_metrics = train_with_early_stopping(
                rows,
                _scaled_input_vector(scaler),
                lambda: [next(epoch_weights)],
                _predict_margins_by_epoch,
                settings.patience,
                settings.max_epochs,
                train_auc=True,
            )
        log.info(
            "trained %d epochs and kept epoch %d", len(val_metrics), len(snapshots)
        )
        history = [
            (
                epoch,
                train.balanced_loss,
                val.loss,
                train.auc,
                val.auc,
                train.precision,
                val.precision,
                train.recall,
                val.recall,
            )
            for epoch, (train, val) in enumerate(
                zip(train_metrics, val_metrics), start=1
            )
        ]
        curves_df = create_small_dataframe(
            rows.sparkSession,
            history,
            f"epoch int, {' double, '.join(LEARNING_CURVE_COLUMNS)} double",
        )
        return cls(snapshots[-1].astype(float), scaler), curves_df.withColumn(
            "is_best", F.col("epoch") == len(snapshots)
        )

    @classmethod
    def from_tables(cls, inputs_df: DataFrame, units_df: DataFrame) -> Network:
        """Build a network from the ``saved_net_inputs`` and ``saved_net_units`` tables.

        Each unit's frozen gain and shift form an affine transform, so they are folded into the next layer.
        """
        input_rows = sorted(
            collect_at_most(inputs_df, MAX_INPUTS, "inputs of the net"),
            key=lambda row: row.input_no,
        )
        means, deviations = (
            {row.feature: row[name] for row in input_rows}
            for name in ("mean", "deviation")
        )
        layer_sizes = (*dense.HIDDEN_UNITS, 1)
        unit_rows = sorted(
            collect_at_most(units_df, sum(layer_sizes), "units of the net"),
            key=lambda row: row.unit_no,
        )
        param_blocks, gains, shifts = (
            [],
            np.ones(len(input_rows)),
            np.zeros(len(input_rows)),
        )
        for layer_no, size in enumerate(layer_sizes, start=1):
            layer = [unit for unit in unit_rows if unit.layer_no == layer_no]
            if len(layer) != size or any(
                len(unit.weights) != len(gains) for unit in layer
            ):
                raise ValueError(
                    f"layer {layer_no} of the saved net needs {size} units of {len(gains)} weights"
                )
            weights = np.array([unit.weights for unit in layer]).T
            param_blocks += [
                (gains[:, None] * weights).ravel(),
                [unit.bias for unit in layer] + shifts @ weights,
            ]
            gains, shifts = np.array([(unit.gain, unit.shift) for unit in layer]).T
        return cls(np.concatenate(param_blocks), Scaler(means, deviations, None, None))

    def score(
        self, rows: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add the fraud probability as ``output_col``."""
        require_columns(rows, self.scaler.means, "the feature table, for the net,")
        weights = self.weights

        @F.arrow_udf("double")
        def margin_udf(inputs: pa.Array) -> pa.Array:
            return pa.array(_predict_margins(weights, to_matrix(inputs)))

        return rows.withColumn(
            output_col,
            sigmoid(margin_udf.asNondeterministic()(_scaled_input_vector(self.scaler))),
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Compute feature attributions for each row's margin, using the training mean as the baseline."""
        weights = self.weights
        features = list(self.scaler.means)

        @F.arrow_udf("array<double>")
        def attributions_udf(inputs: pa.Array) -> pa.Array:
            return to_list_array(dense.compute_attributions(weights, to_matrix(inputs)))

        base_value = float(dense.margins(weights, np.zeros((1, len(features))))[0])
        explained_df = rows.withColumn(
            "parts", attributions_udf(_scaled_input_vector(self.scaler))
        )
        return unpack_explanation(explained_df, base_value, features)

    def save(self, folder: Folder) -> None:
        """Save the weights and the scaler."""
        self.scaler.save(folder)
        payload = {"hidden_units": dense.HIDDEN_UNITS, "weights": self.weights.tolist()}
        folder.write_json("network.json", payload)

    @classmethod
    def load(cls, folder: Folder) -> Network:
        """Load a network written by ``save``."""
        return cls(
            np.array(folder.read_json("network.json")["weights"]), Scaler.load(folder)
        )


def _scaled_input_vector(scaler: Scaler, precision: str = "double") -> Column:
    return vector(scaler.expressions().values(), precision)


def _predict_margins(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Predict margins, rounded to nine decimals so that equivalent rows tie regardless of batching."""
    return dense.margins(weights.astype(float), x).round(9)


def _predict_margins_by_epoch(
    snapshots: Sequence[np.ndarray], skip: int, x: np.ndarray
) -> Iterator[np.ndarray]:
    return (_predict_margins(weights, x) for weights in snapshots[skip:])


def _iter_epoch_weights(
    sharded_df: DataFrame, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Train lazily and indefinitely, yielding the weights after each epoch."""
    state = np.stack([weights, 0 * weights, 0 * weights])
    epoch = 0
    while True:
        epoch += 1
        state = _train_epoch(sharded_df, state, epoch)
        yield state[0].copy()


def _train_epoch(sharded_df: DataFrame, state: np.ndarray, epoch: int) -> np.ndarray:
    """Run one training pass per shard from ``state`` and average the results, weighted by row count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            shard_id = TaskContext.get().partitionId()
            x = to_matrix(table["x"])
            y = table["target"].to_numpy()
            sample_weights = table["cost"].to_numpy()
            updated_state = dense.train_pass(
                state, x, y, sample_weights, epoch, [SEED, shard_id]
            )
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "rows": [len(y)],
                    "state": [updated_state.tobytes()],
                }
            )

    results = (
        sharded_df.mapInArrow(train_shard, "shard long, rows long, state binary")
        .toArrow()
        .sort_by("shard")
    )
    shard_states = [
        np.frombuffer(result.as_buffer(), state.dtype) for result in results["state"]
    ]
    return (
        np.average(shard_states, axis=0, weights=results["rows"])
        .reshape(state.shape)
        .astype(state.dtype)
    )
