"""Secrets in texts: long mixed strings, with a random forest to sort out the harmless ones.

Candidates are runs of 16 or more letters, digits and joining signs with a digit among them. Most
are no secrets: digests, identifiers, paths, placeholders. A forest trained on labelled findings tells them
apart by length, changes of character kind, known words inside, signs of a path and the words around.
Everything runs in SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of generated findings that the forest is trained on.
TRAINING_ROWS = 6000
_RUN = r"(?<![A-Za-z0-9+/_.\-])[A-Za-z0-9+/_.\-]{16,}+={0,2}"
#: Words that make a string readable rather than random.
KNOWN_WORDS = (
    "access account admin api app article asset auth backup build cache case change class client com config content count "
    "data date default demo doc docs document download dummy edit end error event example field file final first font function "
    "group header here home html http https image img index info input insert item java json key last line link list log login "
    "main map message module name number object option org output page param part password path photo placeholder post private "
    "product public query report request resource response result sample script search secret section server service session "
    "setting sign source start static status string style support system table tag target template test text thumb time title "
    "token type update upload url user value version video view web www your"
).split()
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|bearer|auth)"
HARMLESS_WORDS = r"(?i)(sha\d*|md5|commit|digest|checksum|uuid|guid|revision|etag|hash|build|version|order|phone|isbn|invoice|trace|request.?id)"
FEATURES = ["length", "digits", "changes", "distinct", "hex", "known", "path", "separators", "named_secret", "named_harmless", "assigned"]


def features(found: DataFrame) -> DataFrame:
    """Add the forest's features to findings ``value, before, after``."""
    size = F.length("value")
    share = lambda n: n / size
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    known = "(" + "|".join(sorted(KNOWN_WORDS, key=len, reverse=True)) + ")"
    return found.withColumns(
        {
            "length": size.cast("double"),
            "digits": share(F.regexp_count("value", F.lit("[0-9]"))),
            "changes": share(F.regexp_count("value", F.lit(change))),
            "distinct": F.size(F.array_distinct(F.split("value", ""))).cast("double"),
            "hex": F.col("value").rlike("^[0-9a-fA-F]+$").cast("double"),
            "known": 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / size,
            "path": (F.concat("before", "value", "after").rlike(r"://|\.[a-z]{2,4}\b|(?:/[a-z0-9_.\-]+){2}")).cast("double"),
            "separators": share(F.regexp_count("value", F.lit(r"[/._\-]"))),
            "named_secret": F.col("before").rlike(SECRET_WORDS).cast("double"),
            "named_harmless": F.col("before").rlike(HARMLESS_WORDS).cast("double"),
            "assigned": F.col("before").rlike(r"([=:]\s*[\"']?|Bearer\s+)$").cast("double"),
        }
    )


def generated_findings(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled findings made by rule: ``value, before, after, label``.

    Random keys in several formats stand behind names of secrets (1), behind names of digests and ids
    (0); paths, identifiers, numbers and placeholders stand behind either (0).
    """
    secret = ['token = "', "api_key: ", "password=", "Authorization: Bearer ", '{"secret": "', "export ACCESS_KEY=", "TOKEN = '", "client_secret = ", "the auth token is ", 'pwd: "']
    other = ["sha256:", "commit ", "checksum = ", 'etag: "', "uuid ", "digest: ", "build ", "see ", "md5 = ", "order number ", "and then the ", 'request_id: "', ""]
    digest = lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    text = F.regexp_replace(F.base64(F.unhex(digest("b"))), "=", "")
    keys = F.array(
        F.substring(digest("a"), 1, 40), F.substring(digest("c"), 1, 32), F.upper(F.substring(digest("d"), 1, 40)), digest("e"), F.substring(text, 1, 32), F.substring(text, 1, 40),
        F.concat(F.lit("AKIA"), F.upper(F.substring(F.regexp_replace(text, "[+/]", "Q"), 1, 16))), F.concat(F.lit("ghp_"), F.substring(F.regexp_replace(text, "[+/]", "x"), 1, 36)),
    )
    word = lambda k: F.element_at(F.array(*map(F.lit, KNOWN_WORDS)), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(KNOWN_WORDS))) + 1).cast("int"))
    number = F.pmod(F.xxhash64("id"), F.lit(10**6)).cast("string")
    plain = F.array(
        F.concat_ws("_", word(1), word(2), word(3), number), F.concat_ws("/", word(1), word(2), word(3), F.concat(word(4), number, F.lit(".html"))), F.concat(F.lit("your_"), word(1), F.lit("_token_here_1")),
        F.concat(number, F.pmod(F.xxhash64("id", F.lit(5)), F.lit(10**10)).cast("string")), F.concat_ws("-", F.lit("2024-01-01"), word(1), word(2), number), F.concat(F.initcap(word(1)), F.initcap(word(2)), F.initcap(word(3)), number),
    )
    pick = lambda values, k: F.element_at(values, (F.pmod(F.xxhash64("id", F.lit(k)), F.size(values)) + 1).cast("int"))
    kind = F.pmod("id", F.lit(4))
    made = spark.range(rows).select(
        F.when(kind < 3, pick(keys, 11)).otherwise(pick(plain, 12)).alias("value"),
        F.when((kind < 2) | ((kind == 3) & (F.pmod(F.xxhash64("id"), F.lit(2)) == 0)), pick(F.array(*map(F.lit, secret)), 13)).otherwise(pick(F.array(*map(F.lit, other)), 14)).alias("before"),
        F.lit("").alias("after"),
        (kind < 2).cast("double").alias("label"),
    )
    return made.where("length(value) >= 16")


def train(findings: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings ``value, before, after, label``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(findings)).select("features", "label")
    return RandomForestClassifier(numTrees=30, maxDepth=7, seed=7, featureSubsetStrategy="6").fit(rows)


def candidates(docs: DataFrame) -> DataFrame:
    """Each candidate in ``docs`` (``doc_id, text``) with the three words before it and the one after."""
    texts = docs.where(F.col("text").rlike(_RUN)).select("doc_id", F.split("text", r"[ \t\n\r]+").alias("words"))
    long_ = F.expr("filter(sequence(0, size(words) - 1), i -> length(words[i]) >= 16 and words[i] rlike '[0-9]')")
    near = texts.select("doc_id", F.explode(F.transform(long_, lambda i: F.struct(i.alias("word"), F.get("words", i).alias("own"), F.array_join(F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " ").alias("before"), F.coalesce(F.get("words", i + 1), F.lit("")).alias("next")))).alias("x"))
    found = near.select("doc_id", "x.*").withColumn("value", F.explode(F.array_distinct(F.regexp_extract_all("own", F.lit(f"({_RUN})"), F.lit(1)))))
    at = F.instr("own", F.col("value"))
    return found.where(F.col("value").rlike("[0-9]")).select(
        "doc_id", "word", "value",
        F.concat("before", F.lit(" "), F.expr("substring(own, 1, instr(own, value) - 1)")).alias("before"),
        F.concat(F.expr("substring(own, instr(own, value) + length(value))"), F.lit(" "), "next").alias("after"),
    )


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel | None = None) -> DataFrame:
    """Judge every candidate in ``docs``: ``doc_id, word, value, before, score, secret``.

    ``word``: its place among the text's words, from 0; ``before``: the words before it; ``score``: the
    forest's share of votes for a secret, which ``secret`` compares with a half. Without ``model`` one is
    trained on generated findings. A null or empty text has no candidates; repeated rows and rows without
    an id give theirs each.
    """
    model = model or train(generated_findings(docs.sparkSession))
    found = candidates(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(found)))
    score = F.round(F.element_at(vector_to_array("probability"), 2), 6)
    return judged.select("doc_id", "word", "value", "before", score.alias("score")).withColumn("secret", F.col("score") >= 0.5)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; rows, other columns and their order stay.

    A secret found in one row is masked in every row with its ``doc_id``. Rows without an id are masked by
    the secrets of all such rows together.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    lower = [c.lower() for c in docs.columns]
    ident, text = names[lower.index("doc_id")], names[lower.index("text")]
    plain = docs.toDF(*names)
    found = find_secrets(plain.select(F.col(ident).alias("doc_id"), F.col(text).alias("text"))).where("secret")
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("value"), asc=False).alias("secrets"))
    joined = plain.join(found, F.col(ident).cast("long").eqNullSafe(F.col("doc_id")), "left")
    masked = F.aggregate("secrets", F.col(text), lambda t, s: F.replace(t, s, F.lit(mask)))
    return joined.withColumn(text, F.when(F.col("secrets").isNull(), F.col(text)).otherwise(masked)).select(*names).toDF(*docs.columns)
