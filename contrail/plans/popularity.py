"""Airport popularity from passenger market segments, and its distribution.

Market rows are typed once (64-bit passenger counts, trimmed upper-case
codes). Each row adds its passengers to both of its airports; per-airport
totals are then ranked and fitted. The aggregation is partial on the map
side, so a hub that appears in a large share of rows costs one partial row
per task. Fits and ranks run over the per-airport totals, whose number is
bounded by the code space of airports (three characters), not by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.parsing import decimal_long, normalise_code
from contrail.functions.stats import normal_cdf
from contrail.operators.endpoints import airport_endpoints
from contrail.operators.ranking import top_n
from contrail.plans import sqltext as q
from contrail.session import work_path
from contrail.sinks.text import write_table
from contrail.sources.tables import read_markets

MARKETS_COLUMNS = ("passengers", "origin", "dest", "unique_carrier", "airline_id", "year", "month")


def typed_markets(markets: DataFrame) -> DataFrame:
    """Market rows with 64-bit passengers and normalised airport codes; repeats kept."""
    return markets.select(
        decimal_long("passengers").alias("passengers"),
        normalise_code("origin").alias("origin"),
        normalise_code("dest").alias("dest"),
        "unique_carrier",
        "airline_id",
        "year",
        "month",
    )


def airport_totals(markets: DataFrame) -> DataFrame:
    """Passengers in plus out per airport (64-bit), zero totals included.

    Rows whose passengers do not read as a number are dropped first.
    """
    typed = markets.select(
        decimal_long("passengers").alias("passengers"),
        normalise_code("origin").alias("origin"),
        normalise_code("dest").alias("dest"),
    ).where(F.col("passengers").isNotNull())
    ends = airport_endpoints(typed, "origin", "dest", weight="passengers")
    return ends.groupBy("airport").agg(F.sum("weight").cast("bigint").alias("passengers"))


def airport_popularity(markets: DataFrame) -> DataFrame:
    """Per-airport passenger totals, ascending by total, then airport."""
    return airport_totals(markets).orderBy("passengers", "airport")


def _ranked_positive(markets: DataFrame) -> DataFrame:
    positive = airport_totals(markets).where(F.col("passengers") > 0)
    # One window over the per-airport totals (bounded by the number of airports).
    order = Window.orderBy(F.desc("passengers"), F.asc("airport"))
    return positive.withColumn("rank", F.row_number().over(order))


def popularity_rank_frequency(markets: DataFrame) -> DataFrame:
    """Rank-frequency series of positive totals with natural logarithms, for plots."""
    return _ranked_positive(markets).select(
        "airport",
        "passengers",
        "rank",
        F.ln("rank").alias("ln_rank"),
        F.ln("passengers").alias("ln_passengers"),
    )


def fit_popularity_distribution(markets: DataFrame) -> DataFrame:
    """Least-squares fits of ln(total) on ln(rank) (Zipf) and on rank (exponential).

    Both fits come from one aggregation over the ranked totals; r2 is the
    squared correlation; with fewer than two airports, or a constant total,
    the undefined numbers are null.
    """
    ranked = _ranked_positive(markets).select(
        F.ln("passengers").alias("y"), F.ln("rank").alias("x_log"), F.col("rank").cast("double").alias("x")
    )
    enough = F.count(F.lit(1)) >= 2

    def ols(x: str):
        # Least squares from population moments; a zero variance gives null, never an error.
        slope = F.try_divide(F.covar_pop(x, "y"), F.var_pop(x))
        intercept = F.avg("y") - slope * F.avg(x)
        r2 = F.try_divide(F.pow(F.covar_pop(x, "y"), 2), F.var_pop(x) * F.var_pop("y"))
        return [F.when(enough, e) for e in (slope, intercept, r2)]

    zs, zi, zr = ols("x_log")
    es, ei, er = ols("x")
    fits = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        zs.alias("zipf_slope"),
        zi.alias("zipf_intercept"),
        zr.alias("zipf_r2"),
        es.alias("exp_slope"),
        ei.alias("exp_intercept"),
        er.alias("exp_r2"),
    )
    return fits.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("zipf").alias("model"),
                    F.col("zipf_slope").alias("slope"),
                    F.col("zipf_intercept").alias("intercept"),
                    F.col("zipf_r2").alias("r2"),
                    F.col("n").alias("n"),
                ),
                F.struct(
                    F.lit("exponential").alias("model"),
                    F.col("exp_slope").alias("slope"),
                    F.col("exp_intercept").alias("intercept"),
                    F.col("exp_r2").alias("r2"),
                    F.col("n").alias("n"),
                ),
            )
        )
    )


def _empirical_cdf(positive: DataFrame) -> DataFrame:
    """Distinct positive totals with the share of totals at or below and below each."""
    per_value = positive.groupBy("passengers").agg(F.count(F.lit(1)).alias("k"))
    # A running sum in total order over the distinct totals: at most one row
    # per airport, a number bounded by the airport code space, not by rows.
    running = Window.orderBy("passengers").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = per_value.agg(F.sum("k")).scalar()
    cum = F.sum("k").over(running)
    return per_value.select(
        "passengers",
        (cum / n).alias("ecdf_at"),
        ((cum - F.col("k")) / n).alias("ecdf_below"),
    )


def fit_popularity_lognormal(markets: DataFrame) -> DataFrame:
    """Log-normal fit of positive totals (mu, population sigma of ln totals) and its KS distance.

    The two parameters enter the distance as scalar subqueries, so the
    per-total work stays distributed.
    """
    positive = airport_totals(markets).where(F.col("passengers") > 0)
    params = positive.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.ln("passengers")).alias("mu"),
        F.stddev_pop(F.ln("passengers")).alias("sigma"),
    )
    mu = params.select("mu").scalar()
    sigma = params.select("sigma").scalar()
    model = normal_cdf((F.ln("passengers") - mu) / sigma)
    gaps = (
        _empirical_cdf(positive)
        .where(sigma > 0)
        .select(F.greatest(F.abs(F.col("ecdf_at") - model), F.abs(F.col("ecdf_below") - model)).alias("gap"))
    )
    ks = gaps.agg(F.max("gap")).scalar()
    return params.select(
        F.col("n").cast("bigint").alias("n"),
        "mu",
        "sigma",
        F.when((F.col("n") >= 2) & (F.col("sigma") > 0), ks).alias("ks"),
    )


def _clip01(c):
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), c))


def choose_popularity_distribution(markets: DataFrame) -> DataFrame:
    """Compare Zipf, exponential and log-normal laws for airport popularity.

    Each law is fitted to the positive totals and turned into a distribution
    function of the total: the rank-size fits ln t = a + b g(r) imply, for a
    total t, a fitted rank r(t) and so a share 1 - r(t)/n of airports below
    it; the log-normal law gives its own. The Kolmogorov-Smirnov distance of
    each against the empirical distribution scores the law, and the smallest
    distance is chosen. One row per law: model, ks, r2 of the rank fit (null
    for log-normal), n, the fitted parameters (slope and intercept of the
    rank fits, where a Zipf slope near -1 is the classic law and a steeper
    one a general power law; mu and sigma of the log-normal) and ``chosen``.
    """
    positive = airport_totals(markets).where(F.col("passengers") > 0)
    fits = fit_popularity_distribution(markets)
    zipf = fits.where(F.col("model") == "zipf")
    expo = fits.where(F.col("model") == "exponential")
    za, zb = zipf.select("intercept").scalar(), zipf.select("slope").scalar()
    ea, eb = expo.select("intercept").scalar(), expo.select("slope").scalar()
    n = zipf.select("n").scalar()
    logn = fit_popularity_lognormal(markets)
    lt = F.ln("passengers")
    zipf_cdf = _clip01(1 - F.exp((lt - za) / zb) / n)
    expo_cdf = _clip01(1 - ((lt - ea) / eb) / n)

    def gap(model):
        return F.greatest(F.abs(F.col("ecdf_at") - model), F.abs(F.col("ecdf_below") - model))

    scored = _empirical_cdf(positive).agg(F.max(gap(zipf_cdf)).alias("zks"), F.max(gap(expo_cdf)).alias("eks"))
    none = F.lit(None).cast("double")

    def law(model, ks, r2, slope, intercept, mu, sigma):
        return F.struct(
            F.lit(model).alias("model"), ks.alias("ks"), r2.alias("r2"), n.alias("n"),
            slope.alias("slope"), intercept.alias("intercept"), mu.alias("mu"), sigma.alias("sigma"),
        )

    laws = scored.select(
        F.inline(
            F.array(
                law("zipf", F.col("zks"), zipf.select("r2").scalar(), zb, za, none, none),
                law("exponential", F.col("eks"), expo.select("r2").scalar(), eb, ea, none, none),
                law("lognormal", logn.select("ks").scalar(), none, none, none,
                    logn.select("mu").scalar(), logn.select("sigma").scalar()),
            )
        )
    )
    # Three rows, one per law.
    best = Window.orderBy(F.asc_nulls_last("ks"), F.asc("model"))
    return laws.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("ks").isNotNull())


def top_airports_by_market_rows(markets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airports appearing most often in market rows, as origin or destination."""
    ends = airport_endpoints(markets, normalise_code("origin"), normalise_code("dest"))
    counts = ends.groupBy("airport").agg(F.count(F.lit(1)).alias("row_count"))
    return top_n(counts, [F.desc("row_count"), F.desc("airport")], n).select("airport", "row_count", "rank")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def load_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed markets table (partitioned by year) and return it."""
    path = work_path(spark, "tables", tables_dir, "markets")
    return write_table(typed_markets(read_markets(spark, tables_dir)), path, partition_by=["year"]).select(*MARKETS_COLUMNS)


def airport_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_popularity(read_markets(spark, tables_dir))


def popularity_rank_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity_rank_frequency(read_markets(spark, tables_dir))


def fit_popularity_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_popularity_distribution(read_markets(spark, tables_dir))


def fit_popularity_lognormal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_popularity_lognormal(read_markets(spark, tables_dir))


def choose_popularity_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return choose_popularity_distribution(read_markets(spark, tables_dir))


def top_airports_by_market_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_airports_by_market_rows(read_markets(spark, tables_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_TOTALS = f"""
WITH m AS (SELECT {q.num('passengers', 'BIGINT')} AS p, {q.code('origin')} AS o, {q.code('dest')} AS d FROM markets),
ends AS (SELECT o AS airport, p FROM m WHERE p IS NOT NULL UNION ALL SELECT d, p FROM m WHERE p IS NOT NULL),
totals AS (SELECT airport, CAST(SUM(p) AS BIGINT) AS passengers FROM ends GROUP BY airport)"""

LOAD_MARKETS_SQL = f"""
SELECT {q.num('passengers', 'BIGINT')} AS passengers, {q.code('origin')} AS origin, {q.code('dest')} AS dest,
       unique_carrier, airline_id, year, month
FROM markets
"""

AIRPORT_POPULARITY_SQL = f"""{_TOTALS}
SELECT airport, passengers FROM totals ORDER BY passengers, airport
"""

POPULARITY_RANK_FREQUENCY_SQL = f"""{_TOTALS},
r AS (SELECT airport, passengers, CAST(row_number() OVER (ORDER BY passengers DESC, airport) AS INTEGER) AS rank
      FROM totals WHERE passengers > 0)
SELECT airport, passengers, rank, ln(rank) AS ln_rank, ln(passengers) AS ln_passengers FROM r
"""

FIT_POPULARITY_DISTRIBUTION_SQL = f"""{_TOTALS},
r AS (SELECT ln(passengers) AS y, ln(row_number() OVER (ORDER BY passengers DESC, airport)) AS xl,
             CAST(row_number() OVER (ORDER BY passengers DESC, airport) AS DOUBLE) AS x
      FROM totals WHERE passengers > 0),
f AS (SELECT COUNT(*) AS n, regr_slope(y, xl) AS zs, regr_intercept(y, xl) AS zi, power(corr(xl, y), 2) AS zr,
             regr_slope(y, x) AS es, regr_intercept(y, x) AS ei, power(corr(x, y), 2) AS er FROM r)
SELECT 'zipf' AS model, CASE WHEN n >= 2 THEN zs END AS slope, CASE WHEN n >= 2 THEN zi END AS intercept,
       CASE WHEN n >= 2 THEN zr END AS r2, n FROM f
UNION ALL
SELECT 'exponential', CASE WHEN n >= 2 THEN es END, CASE WHEN n >= 2 THEN ei END, CASE WHEN n >= 2 THEN er END, n FROM f
"""

TOP_AIRPORTS_BY_MARKET_ROWS_SQL = f"""
WITH ends AS (SELECT {q.code('origin')} AS airport FROM markets UNION ALL SELECT {q.code('dest')} FROM markets),
c AS (SELECT airport, COUNT(*) AS row_count FROM ends GROUP BY airport)
SELECT airport, row_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY row_count DESC, airport DESC) AS rank FROM c) WHERE rank <= 10
"""
