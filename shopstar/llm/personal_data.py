"""Personal data: patterns for identifiers, and terms that give protected values away.

A masked address can still be guessed from rare words that stand in the same texts.  How much
a term t discloses a protected value e is measured by their pointwise mutual information over
the distinct texts of the corpus, as a share of the information of e itself; a term that occurs
with e only discloses nearly all of it.  Terms beyond a threshold are generalised to what kind
of word they are, and those that disclose nearly everything are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm import spans, storage

#: Patterns of each kind; a look-behind or possessive part only saves useless attempts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
TERM = r"[\p{L}\p{N}]{3,}+"

#: Texts added to those of every term, with the value as often as in the whole corpus; the fewer
#: texts a term has, the more this lowers what it discloses.
PRIOR = 0.5
#: Share of a value's information from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.85, 0.99


def _luhn(number: Column) -> Column:
    digits = F.regexp_replace(number, "[^0-9]", "")

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def identifiers(text: Column) -> Column:
    """Spans of emails, ip addresses, card and phone numbers, by kind and then by start."""
    part = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    valid_ip = rf"^0*{part}(?:\.0*{part}){{3}}$"
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    only_with = lambda mark, found: F.when(F.contains(text, F.lit(mark)), found).otherwise(spans.none())
    return F.concat(
        only_with("@", spans.find(text, EMAIL, "email")),
        only_with(".", F.filter(spans.find(text, IP, "ip"), lambda s: s["value"].rlike(valid_ip))),
        F.filter(spans.find(text, CARD, "card"), lambda s: _luhn(s["value"])),
        only_with("+", F.filter(spans.find(text, PHONE, "phone"), lambda s: digits(s).between(8, 15))),
    )


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Store (text_key, values, terms): the distinct identifiers and terms of each distinct text."""
    lowered = lambda found: F.array_distinct(F.transform(found, F.lower))
    words = F.regexp_extract_all("text", F.lit(TERM), 0)
    values = lowered(F.transform(identifiers(F.col("text")), lambda s: s["value"]))
    found = texts.select(F.md5("text").alias("text_key"), F.struct(values.alias("values"), lowered(words).alias("terms")).alias("t"))
    return storage.store(found.groupBy("text_key").agg(F.first("t").alias("t")).select("text_key", "t.*"), "text-terms")


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """(text_key, terms): what each term discloses of a value in its text, for texts with such terms.

    ``texts`` has ``text``; ``text_key`` is a digest of it, so repeated texts share one row and
    count once.  Terms and values are counted by the distinct texts that hold them.  Values held by
    the same texts disclose the same, so they are judged as one: a list of addresses costs no more
    than a single one.  ``terms`` maps a term to its share and whether only this text has both.
    """
    distinct = _distinct_texts(texts)
    total = F.lit(float(distinct.count() or 1))
    n_term = distinct.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    holders = distinct.filter(F.size("values") > 0)
    held = holders.select("text_key", F.explode("values").alias("value"))
    same_texts = F.struct(F.count("*").alias("n_value"), F.bit_xor(F.xxhash64("text_key")).alias("texts")).alias("held_by")
    groups = held.join(held.groupBy("value").agg(same_texts), "value").select("text_key", "held_by").distinct()
    together = groups.join(holders.select("text_key", F.explode("terms").alias("term")), "text_key")
    n_both = together.groupBy("held_by", "term").agg(F.count("*").alias("n_both"))
    overall = F.col("held_by.n_value") / total
    given_term = (F.col("n_both") + PRIOR * overall) / (F.col("n_term") + PRIOR)
    share = 1 - F.log(given_term) / F.nullif(F.log(overall), F.lit(0.0))
    disclosing = n_both.join(n_term, "term").select("held_by", "term", "n_both", share.alias("share")).filter(F.col("share") >= GENERALISE)
    found = together.join(disclosing, ["held_by", "term"]).groupBy("text_key", "term")
    judged = found.agg(F.max("share").alias("share"), (F.max("n_both") == 1).alias("once"))
    entry = F.struct("term", F.struct("share", "once").alias("found"))
    return judged.groupBy("text_key").agg(F.map_from_entries(F.collect_list(entry)).alias("terms"))


def _places(text: Column, terms: Column) -> Column:
    """Spans of all occurrences of the given terms in a text.

    A term that stands beside a value in one text only may be any rare word.  It counts if it is
    written like a name or a number, with a capital or a digit.
    """
    found_of = lambda word: F.try_element_at(terms, F.lower(word))
    named = lambda word: word.rlike(r"[\p{Lu}\p{N}]")
    tells = lambda word: F.exists(F.array(found_of(word)), lambda found: found.isNotNull() & (~found["once"] | named(word)))
    found = spans.find(text, TERM, "term", tells)
    return F.transform(found, lambda s: F.when(found_of(s["value"])["share"] >= REMOVE, s.withField("kind", F.lit("removed"))).otherwise(s))


def find_personal_data(docs: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``base`` (identifier spans) and ``extra`` (disclosing terms) to the rows of ``docs``.

    The other columns are kept, the text only with ``keep_text``.  A null text has no spans.
    Use names other than ``base``, ``extra`` and ``text_key`` for columns of ``docs``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    terms = disclosing_terms(docs.select(text.alias("text")))
    rows = docs.withColumn("base", identifiers(text))
    # Only texts with an identifier can disclose one; the others need not be moved.
    plain = rows.filter(F.size("base") == 0).withColumn("extra", spans.none())
    held = rows.filter(F.size("base") > 0).withColumn("text_key", F.md5(text)).join(terms, "text_key", "left")
    # Identifiers are blanked out, so that no term is found inside one.
    blanked = spans.replace(F.col(text_col), F.col("base"), lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]))
    places = F.when(F.col("terms").isNotNull(), _places(blanked, F.col("terms"))).otherwise(spans.none())
    found = plain.unionByName(held.withColumn("extra", places).drop("terms", "text_key"))
    return found if keep_text else found.drop(text_col)


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked; columns are kept, null texts stay null.

    Identifiers become their kind in brackets.  A disclosing term becomes ``[word]`` or
    ``[number]``, or is removed if it discloses nearly everything.
    """
    # The text is taken out of the row, so that it is moved once; other columns may have any name.
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col], F.lit(True).alias("_row")).alias("doc")
    found = find_personal_data(docs.select(rest, F.col(text_col).alias("text")), keep_text=True)
    word = lambda s: F.when(s["value"].rlike("^[0-9]+$"), "[number]").otherwise("[word]")
    mark = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "term", word(s)).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    everything = F.concat("base", "extra")
    clean = F.when(F.size(everything) > 0, spans.replace(F.col("text"), everything, mark)).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
