"""Pseudonyms for personal data that keep the format of what they replace.

Card, phone and social security numbers, network addresses and dates are found by pattern
and checked; each valid one is put through a keyed Feistel permutation of all values of its
format.  Equal values therefore get equal pseudonyms in every document, different values
different ones, and a pseudonym is again a valid value.  E-mail addresses and secrets have
no such number behind them and get keyed digests in their format.  Everything runs as SQL
expressions inside Spark.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.common import read_documents

#: Feistel rounds.
ROUNDS = 10

SECRET = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[A-Za-z0-9+/_-]{16,}"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){1,8}"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
PHONE = r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD_DIGITS = r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
CARD = rf"(?<!\d)(?:{CARD_DIGITS})(?!\d)"
#: What may stand between digits of a phone number, and values that may follow one or its plus sign.
GAP = r"(?:[ ./-]|[ .-]?\(|\)[ -]?| - )"
OTHER = rf"{ADDRESS}|{SOCIAL}|{DATE}|(?:\d{{4}}[ -]){{3}}\d{{4}}(?![ -]?\d)|\d{{3}}(?:\) ?|[ .-])\d{{3}}[ .-]\d{{4}}(?!\d)"
#: Plus sign and 8 to 15 digits in any groups; ten or more in one piece are a whole number.
WORLD_PHONE = (rf"(?<![\d+])\+(?=[1-9])(?!{ADDRESS}|{SOCIAL}|{DATE})"
               rf"(?:\d{{10,15}}|\d(?:{GAP}?\d){{7}}(?:\d|{GAP}(?!{OTHER})\d){{0,7}})(?!\d)")
ANY = "|".join((SECRET, EMAIL, ADDRESS, SOCIAL, DATE, CARD, PHONE, WORLD_PHONE))
#: Country codes of phone numbers.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Dates are permuted within spans: first day, counted from 0001-01-01, and two factors of the length.
FIRST_DAY, SPANS = "0001-01-01", ((0, 977, 635), (620395, 200, 366), (693595, 200, 366), (766795, 9491, 304))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digest(key: str, *parts: Column) -> Column:
    """Keyed SHA-256 of the parts as lower-case hexadecimal text."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts).cast("binary"), 256)


def permuted(a: Column, b: Column, bases: tuple, key: str, kind: str) -> Column:
    """The image of the pair (``a``, ``b``) under a keyed permutation, as a struct.

    ``a`` and ``b`` are whole numbers from 0 to below their ``bases``.  An alternating
    Feistel network: each round shifts one of them by a keyed digest of the other.
    """

    def shifted(digit: Column, base, other: Column, step: Column) -> Column:
        number = F.conv(F.substring(digest(key, F.lit(kind), step.cast("string"), other.cast("string")), 1, 15), 16, 10)
        return (digit + number.cast("long") % base) % base

    def one_round(state: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(F.when(even, shifted(state["a"], bases[0], state["b"], step)).otherwise(state["a"]).alias("a"),
                        F.when(even, state["b"]).otherwise(shifted(state["b"], bases[1], state["a"], step)).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def padded(number: Column, digits) -> Column:
    """A whole number as text with leading zeros."""
    return F.lpad(number.cast("string"), digits, "0")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A digit text of up to 36 digits, permuted among all digit texts of its length."""
    right = F.floor(F.length(digits) / 2).cast("int")
    left = F.length(digits) - right
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), (power(left), power(right)), key, kind)
    return let(pair, lambda p: F.concat(padded(p["a"], left), padded(p["b"], right)))


def check_digit(payload: Column) -> Column:
    """The Luhn digit that completes a digit text."""
    def term(i: Column) -> Column:
        digit = F.substring(payload, F.length(payload) + 1 - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), lambda s, i: s + term(i))
    return ((10 - total % 10) % 10).cast("string")


def refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced one by one by those of ``digits``."""
    def step(state: Column, char: Column) -> Column:
        is_digit = char.rlike("^[0-9]$")
        return F.struct(F.concat(state["out"], F.when(is_digit, F.substring(digits, state["at"], F.lit(1))).otherwise(char)).alias("out"),
                        (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s["out"])


def card(found: Column, digits: Column, key: str) -> Column:
    """Card number: all digits but the check digit permuted; null if the check digit is wrong."""
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = let(permuted_digits(payload, key, "card"), lambda p: F.concat(p, check_digit(p)))
    return F.when(check_digit(payload) == F.substring(digits, F.length(digits), F.lit(1)), let(new, lambda n: refilled(found, n)))


def phone(found: Column, digits: Column, key: str) -> Column:
    """Phone number: all digits permuted but the country code, which without a plus sign is what precedes the last ten."""
    country = F.when(found.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(F.length(digits) - 10)
    new = F.concat(F.substring(digits, F.lit(1), country), permuted_digits(F.substring(digits, country + 1, F.length(digits)), key, "phone"))
    return let(new, lambda n: refilled(found, n))


def address(found: Column, digits: Column, key: str) -> Column:
    """IPv4 address, permuted among all addresses; null if a part exceeds 255."""
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), key, "address")
    octets = lambda n: F.concat_ws(".", F.shiftright(n, 8).cast("string"), (n % 256).cast("string"))
    return F.when(F.array_max(parts) < 256, let(pair, lambda p: F.concat_ws(".", octets(p["a"]), octets(p["b"]))))


def social(found: Column, digits: Column, key: str) -> Column:
    """US social security number, permuted among the valid ones; null if it is not valid."""
    area, group, serial = (F.substring(digits, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "social")

    def text(p: Column) -> Column:
        low = p["b"] % 9999
        return F.concat_ws("-", padded(p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), 3),
                           padded(((p["b"] - low) / 9999).cast("int") + 1, 2), padded(low + 1, 4))

    return F.when(valid, let(pair, text))


def date(found: Column, digits: Column, key: str) -> Column:
    """Calendar date, permuted within its span of years; null if there is no such day.

    The spans from 1700 to 2100 have about 200 years.  ``dd/mm/yyyy`` is tried before
    ``mm/dd/yyyy``, and each form is kept.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def moved(form: str) -> Column:
        def image(n: Column) -> Column:
            start, years, days = (F.coalesce(*(F.when(n >= span[0], F.lit(span[i])) for span in reversed(SPANS))) for i in range(3))
            pair = permuted(F.floor((n - start) / days), (n - start) % days, (years, days), key, "date")
            return F.when(n >= 0, F.date_format(F.date_add(first, let(pair, lambda p: start + p["a"] * days + p["b"]).cast("int")), form))

        return let(F.date_diff(F.try_to_timestamp(found, F.lit(form)).cast("date"), first), image)

    return F.when(found.contains("/"), F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))).otherwise(moved("yyyy-MM-dd"))


def email(found: Column, key: str) -> Column:
    """E-mail address with a digest as user and a reserved domain."""
    return F.concat(F.lit("user."), F.substring(digest(key, F.lit("email"), F.lower(found)), 1, 12), F.lit("@mail.example.org"))


def secret(found: Column, key: str) -> Column:
    """Assignment of a secret, with a digest of the same length in place of the value."""
    value = F.regexp_extract(found, "[A-Za-z0-9+/_-]+$", 0)
    hidden = digest(key, F.lit("secret"), F.lower(value))
    return F.concat(F.substring(found, F.lit(1), F.length(found) - F.length(value)),
                    F.substring(F.repeat(hidden, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value)))


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of ``ANY``; the match itself where it does not hold valid data."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    number = (F.when(whole(r"\d+(\.\d+){3}"), address(found, digits, key))
              .when(whole(r"\d{3}-\d{2}-\d{4}"), social(found, digits, key))
              .when(whole(r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}"), date(found, digits, key))
              .when(whole(CARD_DIGITS), card(found, digits, key))
              .otherwise(phone(found, digits, key)))
    return F.when(found.rlike("[:=]"), secret(found, key)).when(found.contains("@"), email(found, key)).otherwise(F.coalesce(number, found))


def pseudonymised(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` following the new text.

    With the same ``key`` equal values get equal pseudonyms in every run; without one a
    random key links them within this run only.  A null text stays null, with its row.
    Numbers that fail their check (Luhn digit, parts of an address, calendar) stay as they
    are.  Columns of ``docs`` and their order do not change.
    """
    key = key or secrets.token_hex(16)
    # Every pattern needs a digit or one of these signs; other texts need no search.
    worth = F.col("text").rlike("[0-9@:=]")
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    new = F.transform(found, lambda m: pseudonym(m, key))
    pairs = F.zip_with(F.split("text", ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = docs.withColumn("text", F.when(worth, F.array_join(pairs, "")).otherwise(F.col("text")))
    return changed.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymised(read_documents(spark, base_dir)).select("doc_id", "text", "n_chars")
