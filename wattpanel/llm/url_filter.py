"""Judge URLs by host rules, and where no rule fits by the words in host and path.

Host names run words together, so each label is split into the likeliest words: the Viterbi path under
word frequencies of the crawled pages. Multinomial naive Bayes then scores the words of host and path.
It learns from the URLs that the rules decide and from words that name unwanted kinds of site.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

#: Words in the names of sites that are not wanted as training text.
UNWANTED = ["adult", "ads", "bet", "bets", "betting", "bingo", "casino", "cheap", "escort", "jackpot", "loan", "loans", "nude",
            "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "warez", "win", "xxx"]
#: Each unwanted word counts as often as this share of all words that the rules block.
UNWANTED_SHARE = 0.02
#: Longer runs of letters are not counted as words.
LONGEST = 30


def split_url(url: str) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null URL or one without `://`."""
    after = F.expr(f"if(instr({url}, '://') > 0, substring({url}, instr({url}, '://') + 3), '')")
    after = F.regexp_replace(F.coalesce(after, F.lit("")), "(?s)[?#].*", "")
    host = F.substring_index(after, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, after.substr(F.length(host) + 1, F.length(after))


def fitting_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule, as a struct of `rule` and `verdict`, whose host is `host` or a parent and whose path starts `path`."""
    fits = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits = F.when(own & path.startswith("/" + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def word_counts(pages: DataFrame, html_col: str) -> DataFrame:
    """Every `word` in the text of all pages and how often it occurs there, `n`."""
    text = F.regexp_replace(F.lower(F.col(html_col)), "(?s)<(script|style).*?</\\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, "[^\\p{L}]+")).alias("word")).where(f"length(word) between 1 and {LONGEST}")
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _with_unwanted(counts: DataFrame) -> DataFrame:
    """The counts, in which each unwanted word is at least as frequent as the median word."""
    values = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy("n").collect()
    left, usual = sum(r["words"] for r in values) // 2, 1
    for r in values:
        usual, left = r["n"], left - r["words"]
        if left < 0:
            break
    unwanted = counts.sparkSession.createDataFrame([(w, usual) for w in UNWANTED], "word string, n long")
    return counts.union(unwanted).groupBy("word").agg(F.max("n").alias("n"))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that `name` is made of; an unknown piece costs more with each letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max(
            (best[start][0] + (math.log(counts[w] / total) if (w := name[start:end]) in counts else -math.log(total) - 3.0 * len(w)), start)
            for start in range(max(0, end - LONGEST), end)))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def split_pieces(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct `piece` with its likeliest `words`. Only the counts of its own substrings go to a piece."""
    total = counts.agg(F.sum("n")).first()[0]

    @F.pandas_udf("array<string>")
    def likeliest(piece, words, ns):
        return pd.Series([segment(p, dict(zip(w, n, strict=True)), total) for p, w, n in zip(piece, words, ns, strict=True)], dtype=object)

    parts = f"flatten(transform(sequence(1, length(piece)), i -> transform(sequence(1, least({LONGEST}, length(piece) - i + 1)), l -> substring(piece, i, l))))"
    found = pieces.select("piece", F.explode(F.array_distinct(F.expr(parts))).alias("word")).join(counts, "word", "left")
    known = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))
    return found.groupBy("piece").agg(known.alias("known")).select("piece", likeliest("piece", "known.word", "known.n").alias("words"))


def word_weights(seen: DataFrame) -> DataFrame:
    """The log odds, `weight`, by which each `word` speaks for blocking, from its `block` and `allow` counts."""
    blocked = seen.agg(F.sum("block")).first()[0] or 0
    unwanted = seen.sparkSession.createDataFrame([(w, max(1.0, UNWANTED_SHARE * blocked), 0.0) for w in UNWANTED], "word string, block double, allow double")
    known = materialize(seen.select("word", "block", "allow").union(unwanted).groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")), "word-classes")
    block, allow = known.agg(F.sum("block") + F.count("*"), F.sum("allow") + F.count("*")).first()
    return known.select("word", (F.log((F.col("block") + 1) / block) - F.log((F.col("allow") + 1) / allow)).alias("weight"))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Per page its id, `host`, `path`, the `rule` that decides (else null) and the `verdict`, allow or block.

    Without a rule, naive Bayes decides, with equal chances for both before it reads a word. A null or
    blank URL has no words and is allowed. Rows that repeat are judged each."""
    host, path = split_url(url_col)
    read = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("_row"))
    ruled = materialize(read.withColumn("fits", fitting_rule(rules, F.col("host"), F.col("path"))), "urls")
    letters = F.split(F.lower(F.concat("host", F.lit("/"), "path")), "[^\\p{L}]+")
    pieces = ruled.select("_row", "fits", F.explode(letters).alias("piece")).where("piece != ''")

    # each distinct piece once, with how many URLs of either verdict hold it
    verdict = F.col("fits.verdict")
    distinct = materialize(pieces.groupBy("piece").agg(F.count_if(verdict == "block").alias("block"), F.count_if(verdict != "block").alias("allow")), "pieces")
    counts = materialize(_with_unwanted(materialize(word_counts(pages, html_col), "words")), "word-counts")
    words = materialize(split_pieces(distinct, counts).join(distinct, "piece").select("piece", "block", "allow", F.explode("words").alias("word")), "piece-words")

    seen = words.where("block + allow > 0").groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    weights = words.join(word_weights(seen), "word").groupBy("piece").agg(F.sum("weight").alias("weight"))
    scores = pieces.where("fits is null").join(weights, "piece").groupBy("_row").agg(F.round(F.sum("weight"), 9).alias("score"))

    judged = F.when(F.col("fits").isNotNull(), verdict).when(F.col("score") > 0, "block").otherwise("allow")
    return ruled.join(scores, "_row", "left").select(id_col, "host", "path", F.col("fits.rule").alias("rule"), judged.alias("verdict"))
