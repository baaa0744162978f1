"""Column names, category codes and model constants of the response model.

Everything insurance-specific lives here so the operators can stay generic:
they take column names and numbers, and this module supplies the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Row key and the label of the labelled records.
KEY = "id"
LABEL_SOURCE = "Response"

# The attribute columns in delivered order (the order of the CSV header).
ATTRIBUTES = (
    "Gender",
    "Age",
    "Driving_License",
    "Region_Code",
    "Previously_Insured",
    "Vehicle_Age",
    "Vehicle_Damage",
    "Annual_Premium",
    "Policy_Sales_Channel",
    "Vintage",
)

# Encoded columns of a labelled record: attributes then the label.
ENCODED_COLUMNS = ATTRIBUTES + (LABEL_SOURCE,)

# Delivery metadata carried through every step.
SOURCE_FILE = "source_file"
LOADED_AT = "loaded_at"

# Fixed category codes, matched exactly (case, blanks and Unicode count).
CATEGORY_CODES = {
    "Gender": {"Female": 0, "Male": 1},
    "Vehicle_Age": {"< 1 Year": 0, "1-2 Year": 1, "> 2 Years": 2},
    "Vehicle_Damage": {"No": 0, "Yes": 1},
}

# Exact raw codes of the label, used when auditing raw values.
LABEL_CODES = ("0", "1")

# Header names of delivered CSV files; labelled files add the label.
CSV_COLUMNS = (KEY,) + ATTRIBUTES
CSV_LABELLED_COLUMNS = CSV_COLUMNS + (LABEL_SOURCE,)

# Prepared features: Vehicle_Damage is folded into Previously_Insured.
PREPARED_FEATURES = (
    "Gender",
    "Age",
    "Driving_License",
    "Region_Code",
    "Previously_Insured",
    "Vehicle_Age",
    "Annual_Premium",
    "Policy_Sales_Channel",
    "Vintage",
)


@dataclass(frozen=True)
class ModelSpec:
    """Parameters of the preparation, selection and forest steps."""

    premium_column: str = "Annual_Premium"
    premium_range: float = 200.0
    combine_target: str = "Previously_Insured"
    combine_other: str = "Vehicle_Damage"
    # target := other_coef * other + target_coef * target
    combine_other_coef: int = 4
    combine_target_coef: int = -2
    bucket_column: str = "Age"
    bucket_width: int = 10
    selection_p_value: float = 0.5
    max_categories: int = 4
    train_fraction: float = 0.7
    oversample_fraction: float = 0.15
    first_max_bins: int = 25
    grid_below: int = 5
    grid_size: int = 10
    tune_train_ratio: float = 0.8
    num_trees: int = 20
    max_depth: int = 5
    seed: int = 42
    tune_parallelism: int = 4
    # Beyond so many training records, those of equal bins are fitted as one weighted row.
    single_rows: int = 2_000_000
    features: tuple = field(default=PREPARED_FEATURES)

    def grid(self, centre: int | None = None) -> list[int]:
        """Bin counts tried by tuning: centre - grid_below ... upwards."""
        c = self.first_max_bins if centre is None else centre
        return [c - self.grid_below + i for i in range(self.grid_size)]


DEFAULT_SPEC = ModelSpec()
