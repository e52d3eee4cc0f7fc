"""Random forest and linear delay models. Both predict ``label`` in seconds and include their fitted encoding."""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    nanvl,
    transform,
    zeroifnull,
)

from gatewind.functions.delays import non_negative
from gatewind.models import least_squares
from gatewind.models.encoding import (
    ROUTE_FEATURE,
    SCALED_COLUMNS,
    Encoding,
    IndicatorEncoding,
    MeanEncoding,
)
from gatewind.models.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    FLIGHT_NUMBER,
    SEED,
    Feature,
    label_of,
)
from gatewind.models.trees import TreeEnsemble
from gatewind.schemas import STORED_DELAY_COLUMN
from gatewind.session import cached, checkpoint, new_work_dir
from gatewind.sources.files import HadoopDirectory

FOREST_MODEL_TYPE = "RandomForestRegressor"
LINEAR_MODEL_TYPE = "LinearRegression"
MANIFEST_FILE = "model.json"

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8

# Up to this many leaves per forest, MLlib has enough memory to split an entire level in one pass.
_LEVELWISE_LEAVES = 1 << 15


class NoTrainingRowsError(ValueError):
    """Raised when there are no rows to fit a model on."""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters and categorical features. Target encoding makes a modest depth sufficient."""

    trees: int = 100
    max_depth: int = 6
    seed: int = SEED
    categories: tuple[Feature, ...] = (*CATEGORICAL_FEATURES, ROUTE_FEATURE)

    @property
    def grows_by_level(self) -> bool:
        """Whether random sampling is level-wise, making this forest a truncation of any deeper, otherwise equal one."""
        return self.max_depth >= 0 and self.trees << self.max_depth <= _LEVELWISE_LEAVES


DEFAULT_FOREST_CONFIG = ForestSettings()


@dataclass(frozen=True)
class LinearCoefficients:
    """A linear model's intercept and slopes. Category effects are stored as the codes of its encoding."""

    intercept: float
    slopes: list[float]

    def at(self, inputs: Sequence[Column]) -> Column:
        """Return the prediction for ``inputs``: the scaled numeric features followed by the category effects."""
        terms = [value * slope for value, slope in zip(inputs, self.slopes)]
        return sum([*terms, *inputs[len(terms) :]], lit(self.intercept))


@dataclass(frozen=True)
class DelayModel:
    """A fitted regressor with its encoding and scaling, its label column, and the directory it was loaded from.

    ``is_clamped`` controls whether negative predictions are clamped to 0. It is set only for the stored delay label,
    since flights can otherwise be early.
    """

    encoding: Encoding
    regressor: RandomForestRegressionModel | TreeEnsemble | LinearCoefficients
    label: str
    is_clamped: bool
    path: str | None = None

    @property
    def model_type(self) -> str:
        """The model type name recorded in runs."""
        return (
            LINEAR_MODEL_TYPE
            if isinstance(self.regressor, LinearCoefficients)
            else FOREST_MODEL_TYPE
        )

    @property
    def inputs(self) -> tuple[Feature, ...]:
        """The features required in a scoring request for this model."""
        return (
            (*FEATURES, FLIGHT_NUMBER)
            if FLIGHT_NUMBER.field in self.encoding.categories
            else FEATURES
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``raw_prediction`` and ``predicted_s`` to rows that have the feature columns.

        Both are finite and in seconds; ``predicted_s`` has any clamping applied. Neither is meaningful for rows with a
        missing numeric feature.
        """
        scored_df = (
            self._apply(rows)
            .withColumn("raw_prediction", _clamp_prediction(col("predictions")[0]))
            .drop("predictions")
        )
        return scored_df.withColumn("predicted_s", self._clamped(col("raw_prediction")))

    def predict_variants(
        self, rows: DataFrame, variants: Sequence[Mapping[str, Column]]
    ) -> DataFrame:
        """Add a ``predictions`` array holding the baseline ``predicted_s`` followed by one prediction per variant.

        A variant overrides some of the feature columns. Each row is encoded once, and a variant recomputes only what
        its overrides affect.
        """
        clamped_predictions = transform(
            "predictions",
            lambda prediction: self._clamped(_clamp_prediction(prediction)),
        )
        return self._apply(rows, variants).withColumn(
            "predictions", clamped_predictions
        )

    def cut(self, depths: Sequence[int]) -> list["DelayModel"]:
        """Return this forest truncated to each depth. Truncated models can predict but cannot be saved."""
        spark = self.encoding.vocabulary.sparkSession
        # The mean predictions of internal nodes are only available from a saved forest.
        self.regressor.save(path := new_work_dir(spark, "forest"))
        nodes = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.id", "nodeData.prediction")
            .toArrow()
        )
        node_means = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])[
            "prediction"
        ].to_numpy()
        return [
            replace(self, regressor=self._trees.cut(depth, node_means), path=None)
            for depth in depths
        ]

    @cached_property
    def _trees(self) -> TreeEnsemble:
        return (
            self.regressor
            if isinstance(self.regressor, TreeEnsemble)
            else TreeEnsemble.of(self.regressor)
        )

    def _apply(
        self, rows: DataFrame, variants: Sequence[Mapping[str, Column]] = ()
    ) -> DataFrame:
        is_forest = self.model_type == FOREST_MODEL_TYPE
        original_columns = set(rows.columns)
        inputs = []
        unseen_code = self.encoding.overall_mean if is_forest else 0.0
        for i, values in enumerate(
            [{name: col(name) for name in self.encoding.columns}, *variants]
        ):
            rows, encoded = self.encoding.inputs(
                rows, values, unseen_code, f"category_code_{i}"
            )
            inputs.append(encoded)
        if is_forest:
            predictions = self._trees.predictions(list(inputs[0].values()), inputs[1:])
        else:
            predictions = array(
                *[
                    self.regressor.at(list((inputs[0] | overrides).values()))
                    for overrides in inputs
                ]
            )
        return rows.withColumn("predictions", predictions).drop(
            *set(rows.columns) - original_columns
        )

    def _clamped(self, prediction: Column) -> Column:
        return non_negative(prediction) if self.is_clamped else prediction

    def save(self, path: str) -> None:
        """Write the model to a directory. The manifest is written last, so an interrupted save cannot be loaded."""
        manifest = {
            "model_type": self.model_type,
            "label": self.label,
            "is_clamped": self.is_clamped,
        }
        if self.model_type == FOREST_MODEL_TYPE:
            self.regressor.save(f"{path}/regressor")
        else:
            manifest["line"] = asdict(self.regressor)
        self.encoding.save(f"{path}/encoding")
        HadoopDirectory(self.encoding.vocabulary.sparkSession, path).write_json(
            MANIFEST_FILE, manifest
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DelayModel":
        """Load a saved model."""
        model_dir = HadoopDirectory(spark, path)
        if not model_dir.has(MANIFEST_FILE):
            raise FileNotFoundError(f"{path} holds no complete model")
        manifest = model_dir.read_json(MANIFEST_FILE)
        is_forest = manifest["model_type"] == FOREST_MODEL_TYPE
        regressor = (
            RandomForestRegressionModel.load(f"{path}/regressor")
            if is_forest
            else LinearCoefficients(**manifest["line"])
        )
        encoding = Encoding.load(spark, f"{path}/encoding")
        return DelayModel(
            encoding,
            regressor,
            manifest["label"],
            manifest["is_clamped"],
            model_dir.path,
        )


def fit_forests(
    examples: DataFrame,
    candidates: Sequence[ForestSettings],
    encoding_rows: DataFrame | None = None,
) -> list[DelayModel]:
    """Fit forests that differ only in size, encoding the examples once for all of them.

    The encoding is fitted on ``examples``, or on ``encoding_rows`` if given, which must include the examples.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(_count(examples) / _ROWS_PER_PARTITION)
    )
    encoding, train_df = MeanEncoding.fit(
        encoding_rows or examples, examples, candidates[0].categories
    )
    # Bootstrap sampling depends on partitioning and row order. Deriving both from the data alone keeps the samples
    # reproducible across file layouts, clusters and executor failures.
    repartitioned_df = train_df.select("record_id", "label", "features").repartition(
        num_partitions, "record_id"
    )
    train_df = checkpoint(repartitioned_df.sortWithinPartitions("record_id"))
    return [
        _build_delay_model(encoding, _forest(settings).fit(train_df), examples)
        for settings in candidates
    ]


def fit_forest(
    examples: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_CONFIG,
    encoding_rows: DataFrame | None = None,
) -> DelayModel:
    """Fit one random forest."""
    return fit_forests(examples, [settings], encoding_rows)[0]


def fit_linear(
    examples: DataFrame,
    categories: Sequence[Feature] = (FLIGHT_NUMBER, *CATEGORICAL_FEATURES),
    encoding_rows: DataFrame | None = None,
) -> DelayModel:
    """Fit least squares with an intercept on the scaled numeric features and one-hot encoded categories."""
    _count(examples)
    one_hot = IndicatorEncoding.fit(encoding_rows or examples, categories)
    with cached(
        one_hot.encode(examples).select(*SCALED_COLUMNS, *one_hot.code_columns, "label")
    ) as encoded_df:
        solution = least_squares.solve_ridge(
            encoded_df, SCALED_COLUMNS, one_hot.code_columns
        )
    effects_df = one_hot.vocabulary.withColumnRenamed("code", "place").join(
        solution.effects, "place"
    )
    vocabulary = checkpoint(
        effects_df.drop("place").withColumnRenamed("effect", "code")
    )
    encoding = Encoding(one_hot.ranges, one_hot.categories, vocabulary)
    return _build_delay_model(
        encoding, LinearCoefficients(solution.intercept, solution.slopes), examples
    )


def _clamp_prediction(prediction: Column) -> Column:
    # Extreme inputs can overflow the linear model.
    limit = lit(sys.float_info.max)
    return greatest(least(nanvl(zeroifnull(prediction), lit(0.0)), limit), -limit)


def _build_delay_model(
    encoding: Encoding,
    regressor: RandomForestRegressionModel | LinearCoefficients,
    examples: DataFrame,
) -> DelayModel:
    return DelayModel(
        encoding,
        regressor,
        label_of(examples),
        is_clamped=label_of(examples) == STORED_DELAY_COLUMN,
    )


def _forest(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=5,
    )


def _count(examples: DataFrame) -> int:
    if not (count := examples.count()):
        raise NoTrainingRowsError("no flight has a label and all 18 numeric features")
    return count
