"""How competitors' prices move: daily changes, a monthly index, and who was cheapest when.

All jobs first reduce the history to one price per configuration and day or month.
That aggregate is partial before the shuffle, so a configuration with very many price
rows leaves at most one row per calendar day for the windows that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.history import LOOKBACK_DAYS, is_price
from offerlens.operators.intervals import unbroken

# Configurations that agree in these columns are the same server to a buyer.
SAME_SERVER = ["cpu_model_1", "cpu_model_2", "cpu_count", "cores", "ram", "gpu", "gpu_count"]

# Daily price moves, in SQL over offer_prices.
PRICE_CHANGES_SQL = """
WITH daily AS (
  SELECT id_config, date, min(price) AS price FROM offer_prices
  WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY id_config, date),
moves AS (
  SELECT id_config, date, lag(date) OVER w AS previous_date, lag(price) OVER w AS previous_price, price
  FROM daily WINDOW w AS (PARTITION BY id_config ORDER BY date))
SELECT *, price - previous_price AS change FROM moves WHERE price <> previous_price
"""

# Like-for-like monthly index, in SQL over offer_configs and offer_prices.
PRICE_INDEX_SQL = """
WITH daily AS (
  SELECT id_config, date, min(price) AS price FROM offer_prices
  WHERE price > 0 AND isfinite(price) GROUP BY id_config, date),
monthly AS (
  SELECT id_config, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(price, date) AS price
  FROM daily GROUP BY ALL),
links AS (
  SELECT c.provider, n.month, ln(n.price) - ln(o.price) AS step
  FROM monthly n JOIN monthly o ON n.id_config = o.id_config AND o.month = n.month - INTERVAL 1 MONTH
  JOIN offer_configs c ON c.id_config = n.id_config),
steps AS (SELECT provider, month, count(*) AS n_configs, avg(step) AS step FROM links GROUP BY ALL)
SELECT provider, month, n_configs, exp(step) AS change,
       100 * exp(sum(step) OVER (PARTITION BY provider ORDER BY month)) AS index_value
FROM steps
"""

# Cheapest providers by day until 2024-12-15, in SQL over offer_configs and offer_prices.
CHEAPEST_PROVIDER_SQL = """
WITH daily AS (
  SELECT id_config, date, min(price) AS price FROM offer_prices
  WHERE price > 0 AND isfinite(price) AND date <= DATE '2024-12-15' GROUP BY ALL),
valid AS (
  SELECT id_config, price, date, least(date + 31, DATE '2024-12-16',
           coalesce(lead(date) OVER (PARTITION BY id_config ORDER BY date), DATE '9999-12-31')) AS until
  FROM daily),
days AS (
  SELECT c.cpu_model_1, c.cpu_model_2, c.cpu_count, c.cores, c.ram, c.gpu, c.gpu_count, c.provider,
         CAST(unnest(generate_series(v.date, v.until - 1, INTERVAL 1 DAY)) AS DATE) AS day, v.price
  FROM valid v JOIN offer_configs c ON c.id_config = v.id_config),
lows AS (SELECT * EXCLUDE price, min(price) AS price FROM days GROUP BY ALL),
best AS (
  SELECT * FROM lows QUALIFY price = min(price) OVER (
    PARTITION BY cpu_model_1, cpu_model_2, cpu_count, cores, ram, gpu, gpu_count, day)),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY cpu_model_1, cpu_model_2, cpu_count, cores, ram, gpu, gpu_count,
                                          provider ORDER BY day) AS INTEGER) AS run
  FROM best)
SELECT cpu_model_1, cpu_model_2, cpu_count, cores, ram, gpu, gpu_count, provider, min(day) AS from_date,
       max(day) AS to_date, min(price) AS lowest_price
FROM runs GROUP BY cpu_model_1, cpu_model_2, cpu_count, cores, ram, gpu, gpu_count, provider, run
"""


def price_changes(prices: DataFrame) -> DataFrame:
    """One row per configuration and day whose price differs from its previous priced day.

    The lowest price of a day counts; NULL and NaN prices don't.
    """
    daily = (prices.where(F.col("price").isNotNull() & ~F.isnan("price"))
             .groupBy("id_config", "date").agg(F.min("price").alias("price")))
    by_day = Window.partitionBy("id_config").orderBy("date")
    moves = daily.select("id_config", "date", F.lag("date").over(by_day).alias("previous_date"),
                         F.lag("price").over(by_day).alias("previous_price"), "price")
    return (moves.where(F.col("price") != F.col("previous_price"))
            .withColumn("change", F.col("price") - F.col("previous_price")))


def provider_price_index(configs: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly price index of each provider over configurations priced in successive months.

    A configuration's price for a month is the lowest of its last priced day there.
    ``change`` is the geometric mean of the price ratios to the month before, each
    configuration weighing the same; ``index_value`` chains the changes from 100.
    """
    usable = prices.where(is_price(F.col("price")))
    monthly = (usable.groupBy("id_config", F.trunc("date", "month").alias("month"))
               .agg(F.max(F.struct("date", (-F.col("price")).alias("below"))).alias("last"))
               .select("id_config", "month", F.log(-F.col("last.below")).alias("level")))
    by_month = Window.partitionBy("id_config").orderBy("month")
    linked = (monthly.select("id_config", "month", (F.col("level") - F.lag("level").over(by_month)).alias("step"),
                             F.lag("month").over(by_month).alias("previous"))
              .where(F.col("previous") == F.add_months("month", -1)))
    steps = (linked.join(configs.select("id_config", "provider"), "id_config")
             .groupBy("provider", "month").agg(F.count(F.lit(1)).alias("n_configs"), F.avg("step").alias("step")))
    chained = F.sum("step").over(Window.partitionBy("provider").orderBy("month"))
    return steps.select("provider", "month", "n_configs", F.exp("step").alias("change"),
                        (100 * F.exp(chained)).alias("index_value"))


def cheapest_provider_over_time(configs: DataFrame, prices: DataFrame, as_of, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The unbroken runs of days on which a provider was the cheapest for a server specification.

    A price holds until the configuration's next priced day, ``days`` more days at most.
    Each price row gives as many rows as it has days, which are summed up per specification,
    provider and day before they are shuffled.
    """
    end = F.lit(as_of).cast("date")
    daily = (prices.where(is_price(F.col("price")) & (F.col("date") <= end))
             .groupBy("id_config", "date").agg(F.min("price").alias("price")))
    following = F.date_sub(F.lead("date").over(Window.partitionBy("id_config").orderBy("date")), 1)
    last = F.least(F.date_add("date", days), end, following)
    lows = (daily.withColumn("last", last).join(configs.select("id_config", "provider", *SAME_SERVER), "id_config")
            .select(*SAME_SERVER, "provider", "price", F.explode(F.sequence("date", "last")).alias("day"))
            .groupBy(*SAME_SERVER, "provider", "day").agg(F.min("price").alias("lowest_price")))
    least = F.min("lowest_price").over(Window.partitionBy(*SAME_SERVER, "day"))
    cheapest = lows.withColumn("least", least).where("lowest_price = least").select(
        *SAME_SERVER, "provider", "lowest_price", F.col("day").alias("start"), F.date_add("day", 1).alias("stop"))
    return unbroken(cheapest, [*SAME_SERVER, "provider"], ["lowest_price"]).select(
        *SAME_SERVER, "provider", F.col("start").alias("from_date"), F.date_sub("stop", 1).alias("to_date"), "lowest_price")
