"""URL filter: rules for hosts and paths first, then a classifier on character n-grams.

Everything runs as DataFrame expressions and Spark ML transformers, without
Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
N_FEATURES = 1 << 14

# Rule text (host, then path) and verdict. The longest rule that fits decides.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Made-up addresses of the kinds to block: adult pages, pharmacies without licence, gambling, trackers, link farms, pirated goods.
BLOCKED = """
porn-tube.example/videos freeporn.example/hd sex-cams.example/live livesexchat.example/rooms adult-dating.example/join xxx-movies.example/top
hot-escorts.example/city nude-pics.example/gallery adultfriends.example/ erotic-stories.example/new milf-porn.example/1 sexshop24.example/sale
buy-viagra.example/order cialis-online.example/ discount-pharmacy.example/pills no-prescription-meds.example/buy diet-pills.example/offer
pharmacy4you.example/cheap weight-loss-pills.example/ steroids-shop.example/cart generic-pills.example/usa cheapmeds.example/checkout
online-casino.example/slots royalcasino.example/bonus casino-jackpot.example/play poker-room.example/deposit slots-bonus.example/spin
sports-betting.example/odds bet-tips.example/today bets24.example/live lotto-winner.example/claim roulette-online.example/ bingo-cash.example/win
ad-tracker.example/pixel clicktracker.example/redirect adserver.example/banner popads.example/js trackingpixel.example/t ads-network.example/serve
seo-spam.example/links linkfarm.example/directory cheap-backlinks.example/buy spamblog.example/post free-traffic.example/exchange articlespinner.example/
payday-loans.example/apply fast-cash.example/loan crypto-doubler.example/invest earn-money-fast.example/join get-rich.example/now free-iphone.example/win
replica-watches.example/rolex fake-handbags.example/sale warez-crack.example/keygen free-serials.example/download torrent-movies.example/cam
"""
# Made-up addresses of ordinary pages.
ALLOWED = """
dailynews.example/politics/2024 morningpost.example/world localtimes.example/sport/results theherald.example/opinion weather.example/forecast
cityhall.example/services library.example/catalogue university.example/courses/physics school.example/timetable museum.example/exhibitions
hospital.example/visitors health-advice.example/flu dentist-miller.example/contact parliament.example/members taxoffice.example/forms
recipes.example/soup/onion bakery.example/bread gardening-tips.example/roses travelguide.example/italy hiking.example/trails railways.example/timetable
encyclopedia.example/wiki/tides dictionary.example/define/house translate.example/ atlas.example/rivers history-notes.example/rome grammar.example/verbs
code-docs.example/python/lists opensource.example/project/issues mathforum.example/algebra science-daily.example/space astronomy.example/moon
photography.example/lenses musiclessons.example/piano filmreviews.example/drama bookshop.example/novels poetry.example/authors theatre.example/tickets
carrepair.example/brakes furniture.example/tables clothing.example/coats electronics.example/laptops toolshop.example/drills petcare.example/dogs
personal.example/blog/2019/summer myfamily.example/photos knitting.example/patterns chessclub.example/games football-club.example/fixtures
jobs.example/engineer realestate.example/flats insurance.example/home bank.example/accounts lawyers.example/advice charity.example/donate
radio.example/schedule magazine.example/issue/12 conference.example/programme researchlab.example/publications standards.example/documents
blog.example/first-post forum.example/topic/2 wiki.example/start docs.example/install archive.example/page/5 help.example/faq static.example/about
"""


NEUTRAL_PATHS = ["/", "/en/1", "/de/20", "/fr/300", "/es/4000", "/en/5.html", "/60/"]


def split_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the columns host and path (existing ones are replaced).

    The host is what follows the first ``://``, with small letters; the path goes
    up to ``?`` or ``#``. Both are empty for a null or an url without ``://``.
    """
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def rule_column(rules: list[tuple[str, str]] = RULES) -> Column:
    """Text of the longest rule that fits host and path, or null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        of_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits.append(F.when(of_host & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def n_grams(host: Column, path: Column) -> Column:
    """Character n-grams of three and four, those of the host told apart from those of the path.

    Of the host the last label counts as part of every address and is left out;
    digits are all written as 0.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"\.[^.]*\z", ""), r"\A(www|m)\.", "")
    def grams(kind: str, part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(kind), F.substring(part, i, F.lit(n))))

    parts = [("h", F.concat(F.lit("^"), name, F.lit("$"))), ("p", F.regexp_replace(path, "[0-9]+", "0"))]
    return F.concat(*(grams(kind, part, n) for kind, part in parts for n in (3, 4)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table that the classifier learns from: url and label (1: block)."""
    rows = []
    for text, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)):
        for k, address in enumerate(text.split()):
            # Sites of both kinds have pages under a language and a number, which tells nothing.
            host = address.split("/")[0]
            rows += [(f"http://{address}", label), (f"http://{host}{NEUTRAL_PATHS[k % len(NEUTRAL_PATHS)]}", label)]
    values = ", ".join(f"('{u}', {label}D)" for u, label in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(url, label)")


def train_url_model(labelled: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Logistic regression on hashed n-grams, from columns url and label."""
    rows = split_urls(labelled).select("label", n_grams(F.col("host"), F.col("path")).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=n_features, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]).fit(rows)


def judge_urls(
    pages: DataFrame, model: PipelineModel, url: str = "url", rules: list[tuple[str, str]] = RULES, least: float = 0.5
) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and block_score.

    The longest rule that fits decides; without one, pages whose score reaches
    ``least`` are blocked. An url that is null or has no ``://`` has an empty host
    and path, no rule, and is allowed. Existing columns of these names are
    replaced; repeated rows are judged alike.
    """
    made = ["rule", "verdict", "block_score", "grams", "features", "rawPrediction", "probability", "prediction"]
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    # The caller's columns travel in one struct, so none can clash with those of the model.
    rows = split_urls(pages.select(F.struct(*kept).alias("_row"), F.col(url).alias("_address")), "_address")
    rows = rows.withColumns({"rule": rule_column(rules), "grams": n_grams(F.col("host"), F.col("path"))})
    score = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    by_rule = reduce(lambda c, r: c.when(F.col("rule") == r[0], r[1]), rules, F.when(F.lit(False), F.lit("")))
    return (
        model.transform(rows).withColumn("block_score", score)
        .withColumn("verdict", by_rule.otherwise(F.when(F.col("block_score") >= least, "block").otherwise("allow")))
        .drop(*made[3:]).select("_row.*", "host", "path", "rule", "verdict", "block_score")
    )
