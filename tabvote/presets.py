"""Feature recipes, ensemble members and hyperparameter grids for the passenger jobs.

There are two sets of presets. The batch job uses raw titles, mean fare imputation, sample standard
deviation, an extra one-hot slot for unseen categories and hard voting. The study and the service
use normalized titles, mode fare imputation, population standard deviation, no extra slot and soft
voting.
"""

from tabvote import passengers
from tabvote.features.encode import (
    FrequencyOneHotEncoder,
    FixedCategoryOneHotEncoder,
    SortedOneHotEncoder,
    Standardizer,
)
from tabvote.features.impute import MeanImputer, ModeImputer, RegressionImputer
from tabvote.features.recipe import FeatureRecipe
from tabvote.features.steps import FunctionStep
from tabvote.models.classifiers import (
    UNLIMITED_DEPTH,
    BoostedTrees,
    LinearSvm,
    Perceptron,
    PriorBaseline,
    RandomForest,
)
from tabvote.models.kernel import SigmoidKernelSvm
from tabvote.models.search import grid
from tabvote.operators.folds import RandomFolds, StratifiedFolds

AGE_REGRESSION = RegressionImputer("age", ["pclass", "sex"], penalty=0.3)

BATCH_IMPUTATION = FeatureRecipe(
    derive=[FunctionStep.of(passengers.with_raw_title_and_flag)],
    learners=[ModeImputer(["embarked"]), MeanImputer(["fare"]), AGE_REGRESSION],
)
BATCH_FEATURES = FeatureRecipe(
    derive=BATCH_IMPUTATION.derive,
    learners=[
        *BATCH_IMPUTATION.learners,
        FrequencyOneHotEncoder(["pclass", "sex", "embarked", "title"]),
        FixedCategoryOneHotEncoder({"accompanied": [0, 1]}),
        Standardizer(["age", "fare"], ddof=1),
    ],
    vector=[
        "pclass_slot",
        "sex_slot",
        "embarked_slot",
        "accompanied_slot",
        "title_slot",
        "age_z",
        "fare_z",
    ],
)
FAMILY_COUNT_FEATURES = FeatureRecipe(
    derive=BATCH_IMPUTATION.derive,
    learners=[*BATCH_FEATURES.learners, MeanImputer(["sibsp", "parch"])],
    vector=[
        "pclass_slot",
        "sex_slot",
        "embarked_slot",
        "sibsp",
        "parch",
        "title_slot",
        "age_z",
        "fare_z",
    ],
)
STUDY_FEATURES = FeatureRecipe(
    derive=[FunctionStep.of(passengers.with_normalized_title_and_flag)],
    learners=[
        ModeImputer(["embarked", "fare"]),
        AGE_REGRESSION,
        Standardizer(["fare", "age"], ddof=0),
        SortedOneHotEncoder(["title", "accompanied", "embarked", "pclass", "sex"]),
    ],
    vector=[
        "fare_z",
        "age_z",
        "title_slot",
        "accompanied_slot",
        "embarked_slot",
        "pclass_slot",
        "sex_slot",
    ],
)

BATCH_FOLDS = RandomFolds(3)
STUDY_FOLDS = StratifiedFolds(5)

# Untuned members of the two ensembles, and the service's default classifier.
BATCH_MEMBERS = {
    "gbt": BoostedTrees(n_trees=20, max_depth=5, learning_rate=0.1),
    "rf": RandomForest(n_trees=20, max_depth=5),
    "mlp": Perceptron(hidden_layers=(100,), max_iterations=100),
}
STUDY_MEMBERS = {
    "gbt": BoostedTrees(n_trees=100, max_depth=3, learning_rate=0.1),
    "rf": RandomForest(n_trees=100, max_depth=UNLIMITED_DEPTH),
    "mlp": Perceptron(hidden_layers=(100,), max_iterations=100),
}
SERVICE_CLASSIFIER = STUDY_MEMBERS["gbt"]

# Alternative classifiers that service callers can select by name.
CLASSIFIERS = {
    "boosted_trees": BATCH_MEMBERS["gbt"],
    "random_forest": BATCH_MEMBERS["rf"],
    "perceptron": BATCH_MEMBERS["mlp"],
    "linear_svm": LinearSvm(),
    "sigmoid_kernel_svm": SigmoidKernelSvm(),
    "prior_baseline": PriorBaseline(),
}

# Hyperparameter search grids for each ensemble member.
DEPTHS = (3, 4, 5, 6, 7, 8, 9)
FEATURE_FRACTIONS = (0.25, 0.5, 0.75, 1.0)
BATCH_GRIDS = {
    "gbt": grid(BATCH_MEMBERS["gbt"], learning_rate=(0.05, 0.1, 0.3), max_depth=DEPTHS),
    "rf": grid(BATCH_MEMBERS["rf"], max_depth=DEPTHS, feature_share=FEATURE_FRACTIONS),
    "mlp": grid(
        Perceptron(solver="gd"),
        hidden_layers=((100,), (50, 50)),
        step_size=(0.01, 0.03, 0.05),
    ),
}
STUDY_GRIDS = {
    "gbt": grid(
        STUDY_MEMBERS["gbt"], learning_rate=(0.001, 0.03, 0.1, 0.3), max_depth=DEPTHS
    ),
    "rf": grid(
        STUDY_MEMBERS["rf"],
        max_depth=(UNLIMITED_DEPTH, *DEPTHS),
        feature_share=("sqrt", *FEATURE_FRACTIONS),
    ),
    "mlp": grid(STUDY_MEMBERS["mlp"], hidden_layers=((100,), (50, 50), (50, 50, 50))),
}
