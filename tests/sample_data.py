"""Made-up history rows for tests of features and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.calendar import holiday_flag
from demandkit.operators.calendars import with_calendar_baseline


def sample_history(grid: DataFrame, seed: int = 42, noise_sd: float = 2.0) -> DataFrame:
    """Fill a (Date, Product) grid with history rows for load and model-quality tests.

    Units are the calendar baseline plus normal noise, truncated and at least
    1; price is uniform in [100, 2000). Draws are hashed from the seed and the
    row key (Box-Muller for the normal), so the result does not depend on
    partitioning and needs no driver-side random state.
    """
    key = F.concat_ws("|", F.lit(str(seed)), F.col("Product"), F.col("Date").cast("string"))

    def uniform(salt: str):
        h = F.xxhash64(key, F.lit(salt))
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)

    normal = F.sqrt(-2.0 * F.log(uniform("u1"))) * F.cos(2.0 * 3.141592653589793 * uniform("u2"))
    base = with_calendar_baseline(grid)
    units = F.greatest(F.lit(1), (F.col("Baseline") + F.lit(noise_sd) * normal).cast("int"))
    price = (F.floor((F.lit(100.0) + F.lit(1900.0) * uniform("price")) * 100) / 100).cast("decimal(10,2)")
    return base.select(
        "Date", "Product", units.alias("Units_Sold"), price.alias("Unit_Price"),
        holiday_flag("Date").alias("Is_Holiday"),
    )
