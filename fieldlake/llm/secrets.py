"""Secrets in texts: a broad pattern, and a random forest that sorts out false findings.

Every long run of letters, digits and a few signs that holds a digit is a
candidate, and so is every value that a setting with a telling name is given,
whatever its characters. A random forest judges it from its length, how its characters change
kind from one to the next, how much of it looks like words, the words before
it, and whether it is part of a path or an address. The forest is trained from
a table of labelled findings. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that name a secret.
NAMES = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!ors?\b)|bearer)"
#: What stands between the name of a setting and its value.
_GIVEN = r"[\w-]{0,10}[\"'`]?\s{0,2}[:=]{1,2}>?\s{0,2}"
#: A value of 6 or more characters after such a name: up to its closing quote, or to the next setting of an address or a
#: space, without the signs before it. Each row of such signs is read once, whatever its length.
_VALUE = (rf"(?<=[:=>\s\"'`])(?<=[:=]>?\s{{0,2}}[\"'`]?)(?:(?<={NAMES}{_GIVEN}\")[^\"\r\n]{{6,}}+(?=\")|(?<={NAMES}{_GIVEN}')[^'\r\n]{{6,}}+(?=')|"
          rf"(?<={NAMES}{_GIVEN}`)[^`\r\n]{{6,}}+(?=`)|"
          rf"(?<={NAMES}{_GIVEN})(?![:=>])[^\s\"'`<>]{{6,}}?"
          rf"(?:(?<![,;.)\]}}])(?=[,;.)\]}}]*+(?:[\s\"'`<>]|\z))|(?=[&;][\w.-]++=)))")
#: At least 16 characters in a row, with a digit among them; equals signs only fill up the end.
_RUN = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{16,}+(?:=++(?![A-Za-z0-9+/_.-]))?"
CANDIDATE = f"{_VALUE}|{_RUN}"
#: Characters before a candidate that may name it.
BEFORE = 32
FEATURES = ["length", "changes", "digits", "upper", "known_words", "letter_runs", "variety", "in_path", "named", "quoted", "signs"]
#: Words that names of files, hosts and settings are made of.
DICTIONARY = (
    "access admin android apache api app archive article asset auth backup base beta blog build cache cloud code com config "
    "content core css data default demo dev docs download edu email error example file font forum free google guide help home "
    "host html http image img index info int java key lib license list local log login mail main map media model name net news "
    "node number org package page path photo php plugin post private product public release report script search secure server "
    "service site source src static store style svc system temp test text theme time tmp token tool type update upload user "
    "util version video view web wiki work www xml").split()
#: Labelled findings: how the text before the candidate ends, the candidate's form, and whether it is a secret.
#: In a form, x is a hexadecimal digit, m any letter or digit, z any letter, 9 a digit, a a small letter, E a capital; the rest stands for itself.
LABELLED = [
    ('token = "', "x" * 40, 1), ("api_key=", "m" * 32, 1), ('secret: "', "m" * 40, 1), ("password = '", "m" * 20, 1),
    ("Authorization: Bearer ", "m" * 48, 1), ('"access_key": "', "AKIA" + "m" * 16, 1), ("TOKEN=", "x" * 32, 1),
    ("auth_token ", "m" * 36, 1), ("private key ", "m" * 64, 1), ('TOKEN = "', "x" * 40, 1), ("passwd=", "m" * 16, 1),
    ("commit ", "x" * 40, 0), ("sha256:", "x" * 64, 0), ("see ", "aaaa/aaaaa/9999/aaaaaa-aaaa", 0), ("card ", "9" * 16, 0),
    ("the ", "a" * 22, 0), ("on ", "9999-99-99T99.99.99", 0), ("at ", "www.aaaaaaa.example.com", 0), ("from ", "aaaaa.99-aaaa.example.org", 0),
    ("number ", "9" * 20, 0), ("a ", "aaaaaaa-aaaaaa-aaaaaa-9", 0), ("in ", "/aaaa/aaaa/aaaaa_9.aaaa", 0), ("of ", "================", 0),
    ("id ", "x" * 32, 0), ("isbn ", "999-9-99-999999-9", 0), ("token ", "aaaaaaaaaa-aaaaaaaa", 0), ("password ", "aaaaaaaaaaaaaaaaaa", 0),
    ("version ", "9.99.9-aaaaaaaa.99", 0), ("etag ", "x" * 32, 0), ("ref ", "9" * 18, 0), ("key ", "aaaa_aaaaaa_aaaaaa_aaa", 0),
    # Values of settings: short ones, some with signs, and keys without a digit; words, code and placeholders are none.
    ('password = "', "mmmm9mmm", 1), ("password: ", "zm!zm9@m", 1), ("passwd=", "m9m#mmm$mm", 1), ("pwd='", "aaaaa99!", 1),
    ("DB_PASSWORD=", "zaaa@9999", 1), ('secret = "', "z" * 24, 1), ("api_key=", "z" * 20, 1), ("password=", "aaaaaa99", 1),
    ('"password": "', "m" * 12, 1), ('token: "', "z" * 32, 1), ("password = '", "zz#zzz!z", 1), ("&token=", "x" * 40, 1),
    ("password: ", "aaaaaaaa", 0), ('token = "', "aaaaaa", 0), ("auth: ", "Eaaaaaaa", 0), ("password = ", "aaaEaaaaaaa()", 0),
    ("token = ", "aaaa.aaaaaa.aaa", 0), ('secret: "', "aaaaaa aaa aaaaaa", 0), ("password=", "aaaaaaaa_aaaaaaaa", 0),
    ("token: ", "aaaaaaEaaaaaa", 0), ("api_key=", "${EEE_EEE", 0), ("password=", "$EEE_EEEEEEEE", 0), ("password: ", "********", 0), ("auth=", "/aaaaa/aaaaa/aaaa", 0),
    ("tokens: ", "999999", 0), ("api_key=", "EEEE_EEE_EEE", 0), ("token = ", "aaaaaa(aaaa,", 0), ('password: "', "Eaaaa aaaa aaaaaaaa.", 0),
]


def _share(column: str, pattern: str) -> Column:
    """Share of the characters of ``column`` that match ``pattern``."""
    return F.char_length(F.regexp_replace(column, f"[^{pattern}]", "")) / F.char_length(column)


def with_features(found: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES`` to candidates (``before``, ``value``)."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    uncovered = lambda pattern: F.char_length(F.regexp_replace("value", pattern, "")) / F.char_length("value")
    return found.select(
        "*",
        F.least(F.char_length("value"), F.lit(100)).cast("double").alias("length"),
        (F.char_length(kinds) / F.char_length("value")).alias("changes"),
        _share("value", "0-9").alias("digits"),
        _share("value", "A-Z").alias("upper"),
        (1 - uncovered(f"(?i){'|'.join(DICTIONARY)}")).alias("known_words"),
        (1 - uncovered("[A-Z]?[a-z]{4,}")).alias("letter_runs"),
        F.least(F.size(F.array_distinct(F.split("value", ""))) / F.lit(16.0), F.lit(2.0)).alias("variety"),
        (F.col("value").rlike(r"/[A-Za-z_.-]+/|\.[a-z]{2,}($|/)|^/")).cast("double").alias("in_path"),
        F.col("before").rlike(NAMES).cast("double").alias("named"),
        F.col("before").rlike("[\"'`=:]\\s*$").cast("double").alias("quoted"),
        _share("value", "!-/:-@\\[-`{-~ ").alias("signs"))


def labelled_findings(spark: SparkSession, copies: int = 40) -> DataFrame:
    """``before``, ``value`` and ``label``: each labelled form, filled in ``copies`` times."""
    forms = spark.createDataFrame([(i, *row) for i, row in enumerate(LABELLED)], "form int, before string, shape string, label int")
    letters = {"x": "0123456789abcdef", "z": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9": "0123456789", "E": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a": "etaoinshrdlucmfy",
               "m": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"}
    filled = "case c " + " ".join(
        f"when '{sign}' then substr('{own}', 1 + cast(pmod(xxhash64(form, copy, i), {len(own)}) as int), 1)"
        for sign, own in letters.items()) + " else c end"
    return (forms.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .withColumn("value", F.expr(f"array_join(transform(split(shape, ''), (c, i) -> {filled}), '')"))
            .select("before", "value", "label"))


def fit_forest(findings: DataFrame, trees: int = 30) -> RandomForestClassificationModel:
    """Train on ``before``, ``value`` and ``label`` (1 for a secret)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(findings))
    # A copy has no training summary, which would hold the session and go to the executors with the trees.
    return RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=6, seed=11).fit(rows).copy({})


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``value``, ``nth`` (from 1) and the text ``before`` each candidate of every whole text."""
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    # The name of a setting may be a candidate itself, so the text before a value starts with the last one.
    hits = F.arrays_zip(values.alias("value"), F.split("text", CANDIDATE).alias("gap"), F.concat(F.array(F.lit("")), values).alias("last"))
    return (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.posexplode(hits).alias("place", "hit")).where("hit.value is not null")
            .select("doc_id", (F.col("place") + 1).alias("nth"), F.col("hit.value").alias("value"),
                    F.right(F.concat("hit.last", "hit.gap"), F.lit(BEFORE)).alias("before")))


def find(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Secrets in all texts: ``doc_id``, ``nth`` candidate of its text, ``value``, ``before`` and ``score`` (above 0.5).

    Needs ``doc_id`` and ``text``; other columns are ignored. ``findings``
    (``before``, ``value``, ``label``) replaces the built-in labelled ones. Null
    and empty texts have no secrets; repeated rows are reported each time, and
    rows without a ``doc_id`` under a null.
    """
    forest = fit_forest(labelled_findings(docs.sparkSession) if findings is None else findings)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(candidates(docs)))
    return (forest.transform(rows).withColumn("score", vector_to_array("probability")[1]).where("score > 0.5")
            .select("doc_id", "nth", "value", "before", "score"))
