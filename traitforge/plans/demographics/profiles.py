"""Jobs that build numeric features from handset attributes and phone usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitforge.catalog import job
from traitforge.functions.values import finite
from traitforge.operators import encoders
from traitforge.operators.dictionaries import translate
from traitforge.sources.tables import read_table

HANDSET_SIZES = ("ram", "ram_left", "rom", "rom_left", "font_size")
HANDSET_CATEGORIES = ("city", "phone_type", "color", "ct", "carrier", "os")
PHONE_FUNCTIONS = ("func_a", "func_b", "func_c", "func_d", "func_e", "func_f", "func_g")


@job
def age_profile_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build user features from ordinal-encoded handset attributes and min-max scaled phone usage.

    Encodings and ranges are fitted once on all users, labelled or not. Missing values become 0.
    """
    handsets = read_table(spark, input_dir, "user_handsets")
    output_columns = {column: f"{column}_code" for column in HANDSET_CATEGORIES}
    encoded = translate(
        handsets,
        encoders.fit_ordinal_encoding(handsets, HANDSET_CATEGORIES),
        output_columns,
    )
    behaviour = read_table(spark, input_dir, "user_behaviour")
    scaled = encoders.minmax_scale(
        behaviour, encoders.fit_ranges(behaviour, PHONE_FUNCTIONS)
    )
    feature_columns = [
        "gender",
        *HANDSET_SIZES,
        *output_columns.values(),
        "times",
        *PHONE_FUNCTIONS,
    ]
    return (
        read_table(spark, input_dir, "age_users")
        .join(encoded, "uid", "left")
        .join(scaled, "uid", "left")
        .withColumns({column: finite(F.col(column)) for column in HANDSET_SIZES})
        .fillna(0, feature_columns)
        .select("uid", "age", *feature_columns)
    )


@job
def behaviour_scale_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the usage distribution of each of the seven phone functions."""
    return encoders.profile_scaled_columns(
        read_table(spark, input_dir, "user_behaviour"), PHONE_FUNCTIONS
    )
