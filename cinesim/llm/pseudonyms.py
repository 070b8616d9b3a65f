r"""Personal data: format-preserving pseudonyms from a keyed Feistel network.

Payment card numbers, IPv4 addresses, phone numbers, dates and e-mail addresses
are found and validated, and each value is permuted among the values of its own
format: a card number becomes another one with a right check digit, a date
another real date.  Equal values get equal pseudonyms in all documents, however
they are spaced, so links between documents stay; without the key nobody can
tell which value a pseudonym stands for.  All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesim.llm.texts import read_documents

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR = "(?:19|20)[0-9]{2}"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
DATE = (
    rf"(?<![0-9./-])(?:{_YEAR}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9]/[0-3]?[0-9]/{_YEAR}|[0-3]?[0-9]\.[01]?[0-9]\.{_YEAR})(?![0-9/-])"
)
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])"
#: Three or four digits and four more after an area code; after a country code any grouping; after a leading zero
#: one long group or pairs.
PHONE = (
    r"(?<![0-9A-Za-z])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,5}\))?(?:[ ./-]?[0-9]){6,12}"
    r"|(?<![0-9][.,])(?:\(0[1-9][0-9]{0,4}\) ?|0[1-9][0-9]{0,4}[ /-])[0-9]{5,8}|(?<![0-9][.,])0[1-9](?:[ .-][0-9]{2}){4})(?![0-9A-Za-z])"
)
FOUND = "|".join((EMAIL, ADDRESS, DATE, CARD, PHONE))

#: Dates are permuted among this many days from 1900-01-01, the square of a whole number.
_DAYS_ROOT = 270
_ROUNDS = 4


def _hash(key: str, *parts: Column) -> Column:
    """A number of 60 bits that depends on the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def _feistel(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute pairs of numbers below the two sizes: each half in turn is shifted by a keyed hash of the other."""

    def one_round(pair: Column, turn: Column) -> Column:
        new = (pair.left + _hash(key, F.lit(kind), turn, F.lit("left"), pair.right)) % left_size
        other = F.transform(F.array(new), lambda n: F.struct(n.alias("left"), ((pair.right + _hash(key, F.lit(kind), turn, F.lit("right"), n)) % right_size).alias("right")))
        return other[0]

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, one_round)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """A string of 2 to 18 digits, permuted among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = _feistel(key, kind, F.left(digits, half), F.right(digits, rest), size(half), size(rest))
    return _once(pair, lambda p: F.concat(F.lpad(p.left.cast("string"), half, F.lit("0")), F.lpad(p.right.cast("string"), rest, F.lit("0"))))


def luhn_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten for a right card number."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by ``digits``; all else stays."""

    def at(place: Column) -> Column:
        char = F.substr(text, place, F.lit(1))
        return F.when(char.between("0", "9"), F.substr(digits, F.length(_digits(F.left(text, place))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), at), "")


def _card(key: str, text: Column) -> Column:
    def other(digits: Column) -> Column:
        body = permuted_digits(key, "card", F.left(digits, F.length(digits) - 1))
        return _once(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    return _once(_digits(text), lambda d: F.when(luhn_sum(d) % 10 == 0, _refilled(text, other(d))).otherwise(text))


def _phone(key: str, text: Column) -> Column:
    """The last nine digits are permuted, so a number is linked with and without its country code."""
    own = lambda d: F.greatest(F.length(d) - 9, F.lit(0))
    return _once(_digits(text), lambda d: _refilled(text, F.concat(F.left(d, own(d)), permuted_digits(key, "phone", F.substr(d, own(d) + 1)))))


def _address(key: str, text: Column) -> Column:
    part = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    size = F.lit(65536)
    pair = _once(part, lambda p: _feistel(key, "address", p[0] * 256 + p[1], p[2] * 256 + p[3], size, size))
    return _once(pair, lambda p: F.concat_ws(".", F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256))


def _date(key: str, text: Column) -> Column:
    def other(fmt: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(fmt)).cast("date"), F.lit("1900-01-01").cast("date"))
        root = F.lit(_DAYS_ROOT)
        pair = _once(day, lambda d: F.when(d.between(0, _DAYS_ROOT**2 - 1), _feistel(key, "date", F.floor(d / root), d % root, root, root)))
        new = F.date_add(F.lit("1900-01-01").cast("date"), (pair.left * root + pair.right).cast("int"))
        padded = fmt.replace("d", "dd").replace("M", "MM") if "-" not in fmt else fmt
        return F.when(F.length(text) == 10, F.date_format(new, padded)).otherwise(F.date_format(new, fmt))

    return F.coalesce(*[other(f) for f in ("yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy", "d.M.yyyy")], text)


def _email(key: str, text: Column) -> Column:
    """Letters and digits of the local part, each shifted among its kind, half by half as in ``_feistel``."""
    name = F.substring_index(text, "@", 1)

    def shifted(chars: Column, by: Column) -> Column:
        def one(place: Column) -> Column:
            char = F.substr(chars, place, F.lit(1))
            shift = F.conv(F.substr(by, (place * 2) % 60 + 1, F.lit(3)), 16, 10).cast("int")
            moved = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + shift) % size)
            return (
                F.when(char.between("0", "9"), moved("0", 10)).when(char.between("a", "z"), moved("a", 26)).when(char.between("A", "Z"), moved("A", 26)).otherwise(char)
            )

        return F.when(F.length(chars) == 0, chars).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(chars), F.lit(1))), one), ""))

    def keyed(turn: Column, side: str, other: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), turn.cast("string"), F.lit(side), other).cast("binary"), 256)

    def one_round(pair: Column, turn: Column) -> Column:
        left = shifted(pair.left, keyed(turn, "left", pair.right))
        return _once(left, lambda n: F.struct(n.alias("left"), shifted(pair.right, keyed(turn, "right", n)).alias("right")))

    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.left(name, half).alias("left"), F.substr(name, half + 1).alias("right"))
    local = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, one_round, lambda p: F.concat(p.left, p.right))
    return F.concat(local, F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(found, F.lit("@")), _email(key, found))
        .when(whole(ADDRESS), _address(key, found))
        .when(whole(DATE), _date(key, found))
        .when(whole(CARD), _card(key, found))
        .otherwise(_phone(key, found))
    )


def pseudonymised(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with pseudonyms in the column ``text``; other columns and rows stay as they are.

    Null and empty texts stay, as do texts without personal data.
    """
    column = F.col(text)
    pieces, values = F.split(column, FOUND, -1), F.regexp_extract_all(column, F.lit(FOUND), F.lit(0))
    # One piece more than there are values: the last piece is joined to nothing.
    spliced = F.array_join(F.zip_with(pieces, F.transform(values, lambda v: pseudonym(key, v)), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return documents.withColumn(text, F.when(column.rlike("[0-9@]"), spliced).otherwise(column))


def pseudonymise_documents(spark: SparkSession, folder: str, key: str = "cinesim") -> DataFrame:
    """All documents in ``folder`` with pseudonyms for personal data; pass a secret key of your own."""
    return pseudonymised(read_documents(spark, folder).select("doc_id", "text"), key)
