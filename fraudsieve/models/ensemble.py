"""Model ensembles: a weighted blend of three boosted models, and the top-level ensemble that includes it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.columns import BLEND_MEMBERS, ROW_KEY
from fraudsieve.functions.scores import EnsembleWeights, ensemble_probability
from fraudsieve.models.boosted_model import BoostedModel, SymmetricTrees, score_models
from fraudsieve.models.boosting import BoostingConfig, fit_boosted
from fraudsieve.models.network import Network
from fraudsieve.operators.balancing import oversample
from fraudsieve.operators.scaling import anova_scores, selected_feature_names
from fraudsieve.operators.tuning import choose_tree_blend, sweep_tree_blend
from fraudsieve.session import run_concurrently, log
from fraudsieve.storage.folder import Folder


def member_folder(blend_folder: Folder, member: str) -> Folder:
    """Return the storage folder for a blend member."""
    return blend_folder / f"member_{member}"


@dataclass(frozen=True)
class TreeBlend:
    """A blend of three boosted models. ``config`` holds their weights ``w_<member>`` and the ``threshold``."""

    members: dict[str, BoostedModel]
    config: dict

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        folder: Folder,
        settings: Mapping[str, BoostingConfig],
        beta: float = 2.0,
        select_features: bool = True,
        oversample_fraud: bool = True,
    ) -> TreeBlend:
        """Select features and oversample on 'train' only, fit the members, tune on 'val', and save the blend.

        ``rows`` should be materialized. Without oversampling, the members use class weights instead.
        """
        train_df = rows.filter("split = 'train'")
        val_df = rows.filter("split = 'val'")
        if select_features:
            features = selected_feature_names(anova_scores(train_df, features))
        if oversample_fraud:
            oversampled_df = oversample(train_df, features, reread=True).withColumn(
                "split", F.lit("train")
            )
            val_features_df = val_df.selectExpr(*ROW_KEY, "target", "split", *features)
            rows = oversampled_df.unionByName(val_features_df, allowMissingColumns=True)
        fit_tasks = [
            partial(fit_boosted, rows, features, settings[m], member_folder(folder, m))
            for m in BLEND_MEMBERS
        ]
        blend = cls(
            dict(zip(BLEND_MEMBERS, run_concurrently(folder.spark, *fit_tasks))), {}
        )
        scores_df = blend.member_scores(val_df).withColumnRenamed("target", "label")
        config = choose_tree_blend(sweep_tree_blend(scores_df), beta) | {
            "features": list(features),
            "select_features": select_features,
            "oversample_fraud": oversample_fraud,
        }
        folder.write_json("config.json", config)
        return replace(blend, config=config)

    def save(self, folder: Folder) -> None:
        """Save the member models and the blend configuration."""
        folder.write_json("config.json", self.config)
        save_tasks = [
            partial(model.save, member_folder(folder, member))
            for member, model in self.members.items()
        ]
        run_concurrently(folder.spark, *save_tasks)

    @classmethod
    def load(cls, folder: Folder) -> TreeBlend:
        """Load a blend written by ``fit`` or ``save``."""
        config = folder.read_json("config.json")
        load_tasks = [
            partial(BoostedModel.load, member_folder(folder, member))
            for member in BLEND_MEMBERS
        ]
        return cls(
            dict(zip(BLEND_MEMBERS, run_concurrently(folder.spark, *load_tasks))),
            config,
        )

    def member_scores(self, rows: DataFrame) -> DataFrame:
        """Add a ``p_<member>`` probability column for each member."""
        return score_models(
            rows, {f"p_{name}": member for name, member in self.members.items()}
        )

    def score(
        self, rows: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add the members' scores, their weights, and the weighted sum as ``output_col``."""
        weight_cols = {
            f"w_{member}": F.lit(self.config[f"w_{member}"]) for member in self.members
        }
        sum_expr = " + ".join(f"w_{member} * p_{member}" for member in self.members)
        return (
            self.member_scores(rows)
            .withColumns(weight_cols)
            .withColumn(output_col, F.expr(f"least({sum_expr}, 1)"))
        )


@dataclass(frozen=True)
class Ensemble:
    """A weighted ensemble of the main model, the neural network and the tree blend."""

    main: BoostedModel
    net: Network | None
    blend: TreeBlend | None
    weights: EnsembleWeights

    @classmethod
    def load(
        cls,
        main_folder: Folder,
        net_folder: Folder | None,
        blend_folder: Folder,
        weights: EnsembleWeights,
    ) -> Ensemble:
        """Load the saved members. If there is no network, reassign its weight to the main model."""
        if net_folder is None:
            log.info(
                "there is no neural net; its weight of %s moves to the main model",
                weights.net,
            )
            weights = weights.without_net()
        members = run_concurrently(
            main_folder.spark,
            lambda: BoostedModel.load(main_folder),
            lambda: net_folder and Network.load(net_folder),
            lambda: TreeBlend.load(blend_folder),
        )
        return cls(*members, weights)

    def score(self, rows: DataFrame, score_all_members: bool = False) -> DataFrame:
        """Add ``fraud_probability`` and the member scores.

        The main model is always scored. Other zero-weight members are skipped unless ``score_all_members`` is set.
        """
        for name, weight in self.weights._asdict().items():
            if (member := getattr(self, name)) and (
                weight or score_all_members or member is self.main
            ):
                rows = member.score(rows, f"p_{name}")
        return rows.withColumn("fraud_probability", ensemble_probability(self.weights))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Compute feature attributions for the weighted mean of the members' margins, including the network's."""
        weighted_models = [(self.main, self.weights.main)]
        if self.weights.blend:
            members = self.blend.members
            config = self.blend.config
            weighted_models += [
                (model, self.weights.blend * config[f"w_{name}"])
                for name, model in members.items()
            ]
        if not self.weights.net:
            return explain(rows, SymmetricTrees(weighted_models), self.main.features)
        net_df = self.net.explain(rows)
        net_cols = {
            name: f"net_{name}" for name in net_df.columns if name not in rows.columns
        }
        combined_df = explain(
            net_df.withColumnsRenamed(net_cols),
            SymmetricTrees(weighted_models),
            self.main.features,
        )
        sum_cols = {
            name: F.expr(f"{name} + {self.weights.net!r}D * {net_col}")
            for name, net_col in net_cols.items()
        }
        return combined_df.withColumns(sum_cols).drop(*net_cols.values())
