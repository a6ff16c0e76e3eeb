"""Replace personal data by pseudonyms of the same format, with SQL functions only.

A keyed Feistel network permutes the values of a format among themselves: a valid card number
becomes another valid card number, a date another date. Equal values get equal pseudonyms in all
documents, so records stay linked, and without the key the originals cannot be told.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.spans import gaps, matches

ROUNDS = 8
DIGITS = (("0", 10),)
LETTERS = (("0", 10), ("a", 26), ("A", 26))

# What each kind looks like; the first kind that fits at a place wins.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# Unbroken, or in one of the groupings in use. A short group after four full ones may belong to the
# number or not, which its check digit tells.
CARD = (
    r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}|\d{4}(?:[ -]\d{3}){3}"
    r"|\d{4}(?:[ -]\d{4}){3}[ -]\d{1,4}(?![ /.-]?\d)|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}"
)
IP = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
DAY_FIRST_DATE = r"\d{2}[./]\d{2}[./]\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\)|[2-9]\d{2})[ .-]?[2-9]\d{2}[ .-]?\d{4}"
WORLD_PHONE = r"\+[1-9]\d{0,2}(?:[ .-]?\(?\d{2,5}\)?){2,5}"
NUMBERS = "|".join([IP, ISO_DATE, DAY_FIRST_DATE, SOCIAL, CARD, PHONE, WORLD_PHONE])
START, END = r"(?<![\w.%+-])", r"(?![\w-]|\.\d)"
# A time may follow a date at once, and a hyphen may tie a card to a short number on either side.
PATTERN = (
    rf"{START}(?:{EMAIL}|(?:{NUMBERS}){END}|{ISO_DATE}(?=[Tt]\d\d)|(?:{CARD})(?=-\d{{1,6}}(?![\w-])))"
    rf"|(?<=\d-)(?<={START}\d{{1,4}}-)(?:{CARD}){END}"
)
ANY = "[0-9@]"  # every match has one of these

# Days from 1800-01-01 to 2199-12-31: one full cycle of the calendar, which is 189 x 773 days.
FIRST_DAY, DATE_HIGH, DATE_LOW = "1800-01-01", 189, 773


def _noise(key: str, *parts: Column) -> Column:
    """Hexadecimal digits that depend on the key and on every part."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)


def _number(noise: Column, below: int) -> Column:
    return F.pmod(F.conv(F.substring(noise, 1, 15), 16, 10).cast("long"), F.lit(below))


def _shift(text: Column, noise: Column, classes: tuple[tuple[str, int], ...]) -> Column:
    """Move each character within its class by an amount that the noise gives for its place."""

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(noise, F.pmod(i, F.lit(31)) * 2 + 1, F.lit(3)), 16, 10).cast("int")
        out = c
        for first, size in classes:
            last = chr(ord(first) + size - 1)
            turned = F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(size)) + ord(first))
            out = F.when(c.between(first, last), turned).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute(text: Column, key: str, classes: tuple[tuple[str, int], ...] = DIGITS) -> Column:
    """A keyed permutation of all texts with the same length and the same classes of characters."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def swap(state: Column, turn: Column) -> Column:
        changed = _shift(state["a"], _noise(key, turn, F.length(text), state["b"]), classes)
        return F.struct(state["b"].alias("a"), changed.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap, lambda s: F.concat(s["a"], s["b"]))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        put = F.when(digit, F.substring(digits, state["next"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(state["out"], put).alias("out"), (state["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, step, lambda s: s["out"])


def _luhn_sum(digits: Column) -> Column:
    """Checksum of card digits that lack their last one."""

    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 0, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b)


def _check_digit(body: Column) -> Column:
    return F.pmod(-_luhn_sum(body), F.lit(10))


def _card_number(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = permute(body, key)
    # A number that fails the check is no card but, say, a time in milliseconds or an order's number.
    valid = F.right(digits, F.lit(1)).cast("int") == _check_digit(body)
    return F.when(valid, _refill(value, F.concat(new, _check_digit(new).cast("string")))).otherwise(value)


def _card(value: Column, key: str) -> Column:
    """Change a card number, but not a security code, expiry date or quantity beside it."""

    def valid(written: Column) -> Column:
        digits = F.regexp_replace(written, "[ -]", "")
        return F.right(digits, F.lit(1)).cast("int") == _check_digit(F.substring(digits, 1, 15))

    # Only five groups are longer than 20 characters; four full ones take 19. No card has 20 digits.
    size, first, last = F.length(value), F.substring(value, 1, 19), F.substring(value, 6, 19)
    start = F.when((size == 24) & ~valid(first) & valid(last), 6).otherwise(1)
    width = F.when((size == 24) | (size > 20) & valid(first), 19).otherwise(size)
    parts = F.array(F.struct(start.alias("start"), width.alias("width")))

    def changed(p: Column) -> Column:
        card = F.transform(F.array(F.substring(value, p["start"], p["width"])), lambda c: _card_number(c, key))[0]
        return F.concat(F.substring(value, F.lit(1), p["start"] - 1), card, F.substring(value, p["start"] + p["width"], size))

    return F.transform(parts, changed)[0]


def _date(value: Column, key: str, pattern: str) -> Column:
    """Permute a date among all days of the cycle; null if there is no such day in it."""
    days = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    start = F.struct((F.floor(days / DATE_LOW)).cast("long").alias("a"), F.pmod(days, F.lit(DATE_LOW)).cast("long").alias("b"))

    def turn(state: Column, n: Column) -> Column:
        high = F.pmod(state["a"] + _number(_noise(key, n, state["b"]), DATE_HIGH), F.lit(DATE_HIGH))
        low = F.pmod(state["b"] + _number(_noise(key, -n, high), DATE_LOW), F.lit(DATE_LOW))
        return F.struct(high.alias("a"), low.alias("b"))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: (s["a"] * DATE_LOW + s["b"]).cast("int"))
    new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), pattern)
    return F.when(days.between(0, DATE_HIGH * DATE_LOW - 1), new)


def _address(value: Column, key: str) -> Column:
    """Permute an IPv4 address as two numbers of 16 bits; other dotted numbers stay."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    start = F.struct((parts[0] * 256 + parts[1]).alias("a"), (parts[2] * 256 + parts[3]).alias("b"))

    def swap(state: Column, n: Column) -> Column:
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + _number(_noise(key, n, state["b"]), 65536), F.lit(65536)).alias("b"))

    def written(s: Column) -> Column:
        bytes_ = [F.shiftright(s["a"], 8), s["a"].bitwiseAND(255), F.shiftright(s["b"], 8), s["b"].bitwiseAND(255)]
        return F.concat_ws(".", *[b.cast("string") for b in bytes_])

    new = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap, written)
    return F.when(F.array_max(parts) <= 255, new).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Permute the digits after the country code; area and exchange codes keep their first digit,
    which has fewer choices."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    own = F.right(digits, F.lit(10))
    moved = permute(F.concat(F.substring(own, 2, 2), F.substring(own, 5, 6)), key)
    new = F.concat(
        F.substring(digits, F.lit(1), F.length(digits) - 10), F.substring(own, 1, 1), F.substring(moved, 1, 2),
        F.substring(own, 4, 1), F.substring(moved, 3, 6),
    )
    return _refill(value, new)


def _world_phone(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _refill(value, F.concat(F.substring(digits, 1, 2), permute(F.substring(digits, F.lit(3), F.length(digits)), key)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERN``."""
    whole: list[tuple[str, Callable[[Column], Column]]] = [
        (EMAIL, lambda v: F.concat(permute(F.substring_index(v, "@", 1), key, LETTERS), F.lit("@"), F.substring_index(v, "@", -1))),
        (IP, lambda v: _address(v, key)),
        (ISO_DATE, lambda v: F.coalesce(_date(v, key, "yyyy-MM-dd"), v)),
        (r"\d{2}\.\d{2}\.\d{4}", lambda v: F.coalesce(_date(v, key, "dd.MM.yyyy"), v)),
        (r"\d{2}/\d{2}/\d{4}", lambda v: F.coalesce(_date(v, key, "dd/MM/yyyy"), _date(v, key, "MM/dd/yyyy"), v)),
        (SOCIAL, lambda v: _refill(v, permute(F.regexp_replace(v, "-", ""), key))),
        (CARD, lambda v: _card(v, key)),
        (PHONE, lambda v: _phone(v, key)),
    ]
    out = _world_phone(value, key)
    for pattern, change in reversed(whole):
        out = F.when(value.rlike(f"^(?:{pattern})$"), change(value)).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """Replace e-mail names, card and account numbers, phone numbers, IPv4 addresses, social
    security numbers and dates in ``text_col``, and count them in ``count_col``.

    All else in a text stays, and so do all other columns; a column already called ``count_col``
    is replaced. Impossible dates and addresses stay as they are. A null text stays null with
    count 0.
    """
    found = docs.drop(count_col).withColumn(
        "_found", F.when(F.col(text_col).rlike(ANY), matches(F.col(text_col), PATTERN))
    )
    count = F.coalesce(F.size("_found"), F.lit(0))
    pieces = F.zip_with(
        gaps(F.col(text_col), PATTERN), F.transform("_found", lambda v: pseudonym(v, key)),
        lambda g, v: F.concat(g, F.coalesce(v, F.lit(""))),
    )
    text = F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col(text_col))
    return found.withColumns({text_col: text, count_col: F.greatest(count, F.lit(0)).cast("long")}).drop("_found")
