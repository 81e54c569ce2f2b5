"""Replacing personal data with surrogates.

Detected values are replaced by keyed stand-ins of the same type: an address by an
address, a number by one with the same punctuation and country code, a name by one of the same gender and script. The same value always gets
the same surrogate, in whatever format it is written, and different values get different ones: surrogates
that collide with each other or with a value found in the corpus are drawn again.

Only built-in expressions are used; regular expressions are Java's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch

#: What is looked for, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"""(?<![\w+/.-])(?=[\w+/.-]{8})(?<=[=:"'\s])(?<=(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?)[\w+/.-]{8,}""",
    "key": r"(?<![A-Za-z0-9])(?=[A-Za-z_-]{0,63}\d)(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,}+|[0-9a-f]{32,}+)(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w.+])\+\d{8,14}(?!\d)",
    "woman": r"(?<!\p{L})(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|Госпожа|г-жа) \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
    "man": r"(?<!\p{L})(?:Mr\.?|Herr|Monsieur|Señor|Sr\.|Господин|г-н) \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
#: Every detected value has a digit or an at sign, or one of these before it (the first in any case); other texts need no closer look.
SECRET_SIGNS = "token secret passw key".split()
SIGNS = "Mr Ms Miss Mme Madame Monsieur Frau Herr Señor Sr Госпо г-".split()
#: A person with a title, first and family name.
FULL_NAME = rf"^(?:{PATTERNS['woman']}|{PATTERNS['man']})$(?<= \p{{Lu}}\p{{Ll}}{{0,60}} \p{{Lu}}\p{{Ll}}{{0,60}})"
#: The back reference of the card pattern counts groups over the whole alternation, so it gets a name.
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>")
FIRST_NAMES = {
    ("woman", "latin"): "Anna Clara Elena Emma Ines Julia Laura Lena Maria Nora Paula Sofia",
    ("man", "latin"): "Adam Bruno David Emil Felix Hugo Jonas Leon Martin Oscar Paul Simon",
    ("woman", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("man", "cyrillic"): "Антон Борис Глеб Иван Лев Олег Павел Юрий",
}
#: The country code of an international number, by its first digits.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SYLLABLES = {"latin": "ba be da do fa ga ka la le lo ma mi na no pa ra ri sa ta va", "cyrillic": "ба ва да ка ла ли ма на но па ра ро са та"}


def kind_of(value: Column) -> Column:
    """The first pattern that the value matches; a value known only by its surroundings is a secret."""
    out = F.lit("secret")
    for kind, pattern in reversed(PATTERNS.items()):
        if kind != "secret":
            out = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return out


def canonical(kind: Column, value: Column) -> Column:
    """The same for all spellings of a value: digits alone for numbers (after a plus sign, if it has one), lower case for addresses, names without title."""
    return (
        F.when(kind.isin("card", "ssn"), F.regexp_replace(value, r"\D", ""))
        .when(kind == "phone", F.regexp_replace(value, r"[^\d+]", ""))
        .when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
        .when(kind == "email", F.lower(value))
        .when(kind.isin("woman", "man"), F.regexp_replace(value, r"^\S+ ", ""))
        .otherwise(value)
    )


def _pick(words: str, seed: Column, k: int) -> Column:
    """One of the words, by four hexadecimal digits of ``seed``."""
    options = words.split()
    number = F.conv(F.substring(seed, 4 * k + 1, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _surrogate(kind: Column, plain: Column, seed: Column, more: int) -> Column:
    """A stand-in for the canonical value ``plain``, drawn from the 64 hexadecimal digits of ``seed``.

    Names and addresses have ``more`` syllables than at least, so there are always enough of them.
    """
    longer = F.concat(seed, F.sha2(seed, 256))

    def number(k: int, below: int, least: int = 0) -> Column:
        return (F.conv(F.substring(seed, 4 * k + 1, 4), 16, 10).cast("int") % below + least).cast("string")

    digits = F.translate(longer, "abcdef", "072953")
    code = F.regexp_extract(plain, COUNTRY_CODE, 0)
    name = F.lit(None).cast("string")
    for (gender, script), first in FIRST_NAMES.items():
        family = F.initcap(F.concat(*(_pick(SYLLABLES[script], longer, k) for k in range(1, 5 + more))))
        made = F.when(plain.contains(" "), F.concat(_pick(first, seed, 0), F.lit(" "), family)).otherwise(family)
        is_script = plain.rlike(r"\p{IsCyrillic}") == (script == "cyrillic")
        name = F.when((kind == gender) & is_script, made).otherwise(name)
    mail = F.concat(
        F.lower(_pick(FIRST_NAMES["woman", "latin"], seed, 0)), F.lit("."), *(_pick(SYLLABLES["latin"], longer, k) for k in (1, 2, 3, *range(5, 5 + more))),
        number(4, 9000, 1000), F.lit("@example.org"),
    )
    return (
        F.when(kind == "email", mail)
        .when(kind == "ip", F.concat_ws(".", number(3, 16, 240) if more else F.lit("10"), number(0, 256), number(1, 256), number(2, 254, 1)))  # private, then reserved addresses
        .when(kind.isin("card", "ssn"), F.substring(digits, F.lit(1), F.length(plain)))
        .when(kind == "phone", F.concat(code, F.substring(digits, F.lit(1), F.length(plain) - F.length(code))))
        .when(kind == "iban", F.concat(F.substring(plain, 1, 2), F.substring(digits, F.lit(1), F.length(plain) - 2)))
        .when(kind.isin("woman", "man"), name)
        .otherwise(F.substring(F.repeat(seed, 1 + F.length(plain).cast("int") / 64), F.lit(1), F.length(plain)))
    )


def _as_written(kind: Column, value: Column, made: Column) -> Column:
    """The surrogate with the spacing and punctuation, or the title, of ``value``."""
    signs = F.ltrim(made, F.lit("+"))
    filled = F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
        lambda acc, c: F.when(
            c.rlike("^[A-Za-z0-9]$"), F.struct(F.concat(acc.text, F.substring(signs, acc.used + 1, F.lit(1))).alias("text"), (acc.used + 1).alias("used"))
        ).otherwise(F.struct(F.concat(acc.text, c).alias("text"), acc.used.alias("used"))),
        lambda acc: acc.text,
    )
    titled = F.concat(F.regexp_extract(value, r"^\S+ ", 0), made)
    return F.when(kind.isin("card", "ssn", "phone", "iban"), filled).when(kind.isin("woman", "man"), titled).otherwise(made)


def surrogate_map(values: DataFrame, key: str, scratch: Scratch, most_draws: int = 24) -> DataFrame:
    """``value``, ``kind`` and ``surrogate`` for each distinct ``value``; no two canonical values share a surrogate.

    Values whose surrogates collide are drawn again. If some still do after ``most_draws`` draws, which takes nearly as
    many distinct values as their format can tell apart, it is an error.
    """
    found = values.select("value").distinct().withColumn("kind", kind_of(F.col("value")))
    found = scratch.store(found.withColumn("plain", canonical(F.col("kind"), F.col("value"))), "values")
    real = found.select("plain").distinct()
    open_, done, k = found.select("kind", "plain").distinct(), None, 0
    while True:
        seed = F.sha2(F.concat_ws("\u0001", F.lit(key), F.lit(str(k)), "kind", "plain"), 256)
        drawn = open_.select("kind", "plain").withColumn("made", _surrogate(F.col("kind"), F.col("plain"), seed, k))
        taken = real.select(F.col("plain").alias("made"), F.lit("").alias("owner"))
        if done is not None:
            taken = taken.union(done.select("made", F.lit("").alias("owner")))
        first = drawn.select("made", F.concat_ws("\u0001", "kind", "plain").alias("owner")).union(taken).groupBy("made").agg(F.min("owner").alias("owner"))
        drawn = drawn.join(first, "made").withColumn("ok", F.col("owner") == F.concat_ws("\u0001", "kind", "plain")).drop("owner")
        drawn = scratch.store(drawn, f"drawn-{k}")
        good = drawn.where("ok").drop("ok")
        done = good if done is None else done.unionByName(good)
        open_, k = drawn.where("NOT ok"), k + 1
        if open_.isEmpty():
            break
        if k == most_draws:
            raise ValueError(f"too few distinct surrogates for values of kind {[r[0] for r in open_.select('kind').distinct().collect()]}")
    made = found.join(done, ["kind", "plain"])
    return made.select("value", "kind", _as_written(F.col("kind"), F.col("value"), F.col("made")).alias("surrogate"))


def with_surrogates(df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``df`` with personal data in ``text_col`` replaced, and ``n_replaced``, the number of places.

    A full name found after a title is replaced wherever the same text has it.

    ``key`` is the secret that decides on the surrogates. Texts without a detected value,
    null and empty ones stay as they are. Repeated rows stay and are treated alike. A column ``n_replaced`` of ``df`` is replaced.
    """
    df = df.drop("n_replaced")
    scratch = Scratch(df.sparkSession, "surrogates")
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))
    text = F.col("row").getField(text_col)
    maybe = text.rlike("[0-9@]")
    for sign in SIGNS:
        maybe = maybe | F.contains(text, F.lit(sign))
    for sign in SECRET_SIGNS:
        maybe = maybe | F.contains(F.lower(text), F.lit(sign))
    rows = rows.withColumn("found", F.when(maybe, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>")))
    clean = rows.where(F.size("found") == 0).select("row.*", F.lit(0).alias("n_replaced"))
    hits = rows.where(F.size("found") > 0).withColumn("people", F.array_distinct(F.filter("found", lambda x: x.rlike(FULL_NAME))))
    names = F.transform("people", lambda x: F.regexp_replace(F.regexp_replace(x, r"^\S+ ", ""), " ", r"\\s+"))
    named = F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    sought = F.when(F.size("people") > 0, named).otherwise(F.lit(ANY))
    hits = hits.withColumn("found", F.when(F.size("people") > 0, F.regexp_extract_all(text, named, F.lit(0))).otherwise(F.col("found")))
    hits = scratch.store(hits.withColumn("at", F.monotonically_increasing_id()), "hits")
    places = hits.select("at", "people", F.posexplode("found").alias("pos", "written"))
    gap = F.regexp_extract("written", r"^\p{L}+(\s+)\p{L}+$", 1)  # a name without its title has the surrogate of the one with it
    person = F.expr(r"get(filter(people, x -> endswith(x, concat(' ', regexp_replace(written, r'\s+', ' ')))), 0)")
    places = places.withColumn("gap", gap).withColumn("person", F.when(F.col("gap") != "", person))
    places = places.select("at", "pos", "gap", F.col("person").isNotNull().alias("bare"), F.coalesce("person", "written").alias("value"))
    made = surrogate_map(places, key, scratch).select("value", "surrogate")
    bare = F.replace(F.regexp_replace("surrogate", r"^\S+ ", ""), F.lit(" "), F.col("gap"))
    places = places.join(made, "value").withColumn("surrogate", F.when(F.col("bare"), bare).otherwise(F.col("surrogate")))
    lists = places.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("pos", "surrogate"))).alias("made"))
    between = F.split(text, sought, -1)
    replaced = F.array_join(F.zip_with(between, "made", lambda a, b: F.concat(a, F.coalesce(b.surrogate, F.lit("")))), "")
    changed = hits.join(lists, "at").select(
        *((replaced if c == text_col else F.col("row").getField(c)).alias(c) for c in df.columns), F.size("found").alias("n_replaced")
    )
    return clean.unionByName(changed)
