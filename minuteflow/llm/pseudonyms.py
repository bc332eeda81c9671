"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Card and account numbers (with valid check digits), telephone numbers, social security numbers, IP
addresses and calendar dates are read as numbers of their format and permuted by a keyed Feistel
network inside that format.  Mail addresses and access secrets are permuted letter by letter, so that
their shape stays.  A permutation never maps two values to one, so equal values stay linked across
documents and different ones stay apart.  Candidates that are not valid in their format stay as they
are.  Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
TEXT_ROUNDS = 4
DEFAULT_KEY = "minuteflow-pseudonyms"
# What each kind looks like.  No pattern can match inside a longer word or number.
CARD = r"[1-9][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})|4[0-9]{12}|[46][0-9]{18}"
CARD_NUMBER = "[1-9][0-9]{15}|4[0-9]{12}|3[0689][0-9]{12}|3[47][0-9]{13}|[46][0-9]{18}"
NATIONAL = r"(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
PHONE = NATIONAL + r"|\+[1-9](?:[ .()-]{0,2}[0-9]){7,14}"
COUNTRY = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
SOCIAL = r"[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}"
ADDRESS = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
DATE = (r"[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[12][0-9]{3}/[01]?[0-9]/[0-3]?[0-9]|"
        + "|".join(f"[0-3]?[0-9]{gap}[0-3]?[0-9]{gap}[12][0-9]{{3}}" for gap in ("/", "-", r"\.")))
SHORT_YEAR = r"[01]?[0-9]/[0-3]?[0-9]/[0-9]{2}|[0-3]?[0-9]/[01]?[0-9]/[0-9]{2}|[0-3][0-9]\.[01][0-9]\.[0-9]{2}"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
MONTH = "(?:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS) + ")"
NAMED_DATE = rf"[0-3]?[0-9] {MONTH} [12][0-9]{{3}}|{MONTH} [0-3]?[0-9],? [12][0-9]{{3}}"
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = f"(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*[0-9])(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}"
MAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# A secret is what a telling name is set to: anything in quotes or after `password=`, else eight or more
# characters with a digit, so that prose and program code about passwords and tokens stay.
SECRET_NAME = r"(?i:password|passwd|token|secret|api[_-]?key|access[_-]?key)[\"']?[ \t]{0,3}[=:][ \t]{0,3}"
SECRET = (r"AKIA[0-9A-Z]{16}|(?i:password)=[^\x20\x09-\x0D\"']++|" + SECRET_NAME
          + r"(?:\"[^\"\n]++\"|'[^'\n]++'|(?=[A-Za-z_+/.~-]*[0-9])[A-Za-z0-9_+/=.~-]{8,}+(?![(\[]))")
ANY = (r"(?<![\w.%+-])(?:" + "|".join([MAIL, CARD.replace("([ -]?)", "(?<gap>[ -]?)").replace(r"\1", r"\k<gap>"), SOCIAL, DATE,
                                      SHORT_YEAR, NAMED_DATE, ADDRESS, ACCOUNT]) + r")(?![\w%+-]|\.[0-9])|(?<![\w.%+-])(?:" + DATE + r")(?=T[0-9])"
       r"|(?<![\w:.])(?:" + LONG_ADDRESS + r")(?![\w:])|(?<![A-Za-z0-9])(?:" + SECRET + ")"
       r"|(?<![\w+])(?<![0-9][.-])(?:" + PHONE + r")(?![\w-]|\.[0-9])")
CENTURY = 36525  # days from 1950-01-01 to 2049-12-31
WALK = 64


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("/", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(key: str, kind: str, left: Column, right: Column, lefts: int | Column, rights: int | Column) -> Column:
    """Keyed permutation of the pairs (left < lefts, right < rights), as a struct of two longs."""
    def step(s: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_digest(key, F.lit(kind), i, F.when(i % 2 == 0, s["r"]).otherwise(s["l"])), 1, 14),
                       16, 10).cast("long")
        return F.struct(F.when(i % 2 == 0, (s["l"] + noise) % lefts).otherwise(s["l"]).alias("l"),
                        F.when(i % 2 == 0, s["r"]).otherwise((s["r"] + noise) % rights).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
                       F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def check_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled; valid at 0 modulo 10."""
    d = F.transform(F.split(F.reverse(digits), ""), lambda c, i: (
        c.cast("int") * (i % 2 + 1) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0)))
    return F.aggregate(d, F.lit(0), lambda a, x: a + x)


def _pad(x: Column, n: int) -> Column:
    return F.lpad(x.cast("string"), n, "0")


def _permuted(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    left, right = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    size = lambda x: F.pow(F.lit(10), x).cast("long")
    return F.transform(F.array(feistel(key, kind, left, right, size(half), size(n - half))), lambda p: F.concat(
        F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), n - half, F.lit("0"))))[0]


def _spelled(digits: Column, x: Column) -> Column:
    """The digits in place of those of x, everything between them kept."""
    fill = F.aggregate(F.split(x, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda a, c: F.struct(
        F.concat(a["text"], F.when(c.rlike("[0-9]"), F.substr(digits, a["at"], F.lit(1))).otherwise(c)).alias("text"),
        (a["at"] + c.rlike("[0-9]").cast("int")).alias("at")))
    return fill["text"]


def _card(x: Column, key: str) -> Column:
    """The digits that tell the length are kept, the others permuted, the check digit computed anew."""
    d = _digits(x)
    kept = F.when(F.length(d) == 16, 1).otherwise(2)
    body = F.concat(F.substr(d, F.lit(1), kept), _permuted(F.substr(d, kept + 1, F.length(d) - kept - 1), key, "card"))
    full = F.transform(F.array(body), lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    new = F.transform(full, lambda b: _spelled(b, x))[0]
    return F.when(d.rlike(f"^(?:{CARD_NUMBER})$") & (check_sum(d) % 10 == 0), new).otherwise(x)


def _phone(x: Column, key: str) -> Column:
    """Ten-digit numbers keep a valid area, whether or not +1 stands before them; others keep their country.

    Exchanges below 200, which are not in use but are written, are permuted among themselves.
    """
    d = _digits(x)
    ten, head = F.right(d, F.lit(10)), F.substr(d, F.lit(1), F.length(d) - 10)
    area, rest = F.substring(ten, 1, 3).cast("int") - 200, F.substring(ten, 4, 7).cast("int")
    join = lambda pair, low: F.transform(F.array(pair), lambda p: F.concat(head, (p["l"] + 200).cast("string"), _pad(p["r"] + low, 7)))[0]
    national = F.when(rest >= 2_000_000, join(feistel(key, "phone", area, rest - 2_000_000, 800, 8_000_000), 2_000_000)
                      ).otherwise(join(feistel(key, "phone", area, rest, 800, 2_000_000), 0))
    country = F.regexp_extract(d, f"^(?:{COUNTRY})", 0)
    abroad = F.concat(country, _permuted(F.substr(d, F.length(country) + 1), key, "abroad"))
    is_national = d.rlike("^1?[2-9][0-9]{9}$") & (~x.startswith("+") | x.startswith("+1"))
    new = F.when(is_national, national).otherwise(abroad)
    return F.transform(F.array(new), lambda n: _spelled(n, x))[0]


def _social(x: Column, key: str) -> Column:
    """Areas 001-899 without 666, groups 01-99, serials 0001-9999."""
    d = _digits(x)
    area, group, serial = (F.substring(d, *at).cast("int") for at in ((1, 3), (4, 2), (6, 4)))
    pair = feistel(key, "social", area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999)
    new = F.transform(F.array(pair), lambda p: F.concat(
        _pad(p["l"] + 1 + (p["l"] >= 665).cast("int"), 3), F.lit("-"),
        _pad(F.floor(p["r"] / 9999) + 1, 2), F.lit("-"), _pad(p["r"] % 9999 + 1, 4)))[0]
    return F.when((area > 0) & (area != 666) & (group > 0) & (serial > 0), new).otherwise(x)


def _address(x: Column, key: str) -> Column:
    part = F.transform(F.split(x, r"\."), lambda p: p.cast("int"))
    new = F.transform(F.array(feistel(key, "address", part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536)),
                      lambda p: F.concat_ws(".", *[v.cast("string") for v in (
                          F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))[0]
    return F.when(F.array_max(part) < 256, new).otherwise(x)


def _other_day(day: Column, key: str) -> Column:
    """Permuted among the days of its own hundred years, counted from 1950-01-01."""
    offset = F.pmod(day, F.lit(CENTURY))
    return F.transform(F.array(feistel(key, "date", F.floor(offset / 487), offset % 487, 75, 487)),
                       lambda p: (day - offset + p["l"] * 487 + p["r"]).cast("int"))[0]


def _date(x: Column, key: str) -> Column:
    """The same day gets the same pseudonym in every spelling.

    With the year last, dots stand for day.month and other signs for month/day, unless the month would be
    over 12.  Such dates go to days after the 12th, where the order is plain again: the permutation is
    repeated until it meets one.
    """
    part, gap = F.split(x, "[-/.]"), F.regexp_extract(x, "[-/.]", 0)
    year_first, dots = F.length(part[0]) == 4, gap == "."
    turned = ~year_first & (F.when(dots, part[1]).otherwise(part[0]).cast("int") > 12)
    day_first = dots != turned
    short = (F.length(part[0]) == 1) | (F.length(part[1]) == 1) | (F.length(part[2]) == 1)
    iso = F.when(year_first, F.concat_ws("-", part[0], _pad(part[1], 2), _pad(part[2], 2))).when(
        day_first, F.concat_ws("-", part[2], _pad(part[1], 2), _pad(part[0], 2))).otherwise(
        F.concat_ws("-", part[2], _pad(part[0], 2), _pad(part[1], 2)))
    start = F.lit("1950-01-01").cast("date")
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), start)
    late = lambda d: F.dayofmonth(F.date_add(start, d)) > 12
    walked = lambda d: F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), _other_day(d, key), lambda a, _: (
        F.when(turned & ~late(a), _other_day(a, key)).otherwise(a)))

    def spell(d: Column) -> Column:
        new = F.date_add(start, d)
        year, month, number = F.date_format(new, "yyyy"), F.date_format(new, "MM"), F.date_format(new, "dd")
        month, number = (F.when(short, v.cast("int").cast("string")).otherwise(v) for v in (month, number))
        return F.when(year_first, F.concat_ws("-", year, month, number)).when(
            day_first, F.concat_ws("-", number, month, year)).otherwise(F.concat_ws("-", month, number, year))
    new = F.transform(F.transform(F.array(day), walked), spell)[0]
    return F.when(day.isNotNull(), F.replace(new, F.lit("-"), gap)).otherwise(x)


def _short_date(x: Column, key: str) -> Column:
    """Dates whose year has two digits, which stand for the years from 1950 to 2049."""
    year = F.right(x, F.lit(2))
    full = F.concat(F.substr(x, F.lit(1), F.length(x) - 2), F.when(year >= "50", "19").otherwise("20"), year)
    return F.transform(F.transform(F.array(full), lambda d: _date(d, key)), lambda d: (
        F.when(d == full, x).otherwise(F.concat(F.substr(d, F.lit(1), F.length(d) - 4), F.right(d, F.lit(2))))))[0]


def _named_date(x: Column, key: str) -> Column:
    """Dates with an English month name, which stays short if it was."""
    names = F.array(*[F.lit(m) for m in MONTHS])
    name, number = F.regexp_extract(x, "[A-Za-z]+", 0), F.regexp_extract(x, r"\b[0-9]{1,2}\b", 0)
    month = F.array_position(F.transform(names, lambda m: F.left(m, F.lit(3))), F.left(name, F.lit(3)))
    iso = F.concat_ws("-", F.right(x, F.lit(4)), _pad(month, 2), _pad(number, 2))

    def spell(d: Column) -> Column:
        part = F.split(d, "-")
        full, day = F.element_at(names, part[1].cast("int")), part[2].cast("int").cast("string")
        new_name = F.when(F.length(name) == 3, F.left(full, F.lit(3))).otherwise(full)
        return F.when(d == iso, x).when(x.rlike("^[0-9]"), F.concat_ws(" ", day, new_name, part[0])).otherwise(
            F.concat(new_name, F.lit(" "), day, F.when(x.contains(","), ", ").otherwise(" "), part[0]))
    return F.transform(F.transform(F.array(iso), lambda d: _date(d, key)), spell)[0]


def _turned(c: Column, noise: Column, hexadecimal: bool) -> Column:
    """A character moved on by `noise` among those of its kind; marks and other letters stay."""
    def among(first: str, size: int) -> Column:
        return F.char(ord(first) + F.pmod(F.ascii(c) - ord(first) + F.pmod(noise, F.lit(size)), F.lit(size)))
    if hexadecimal:
        signs = F.lit("0123456789abcdef")
        return F.when(c.rlike("^[0-9a-f]$"), F.substr(signs, (F.pmod(F.instr(signs, c) - 1 + F.pmod(noise, F.lit(16)), F.lit(16)) + 1).cast("int"), F.lit(1))
                      ).otherwise(c)
    return F.when(c.rlike("^[0-9]$"), among("0", 10)).when(c.rlike("^[a-z]$"), among("a", 26)).when(c.rlike("^[A-Z]$"), among("A", 26)).otherwise(c)


def permuted_text(x: Column, key: str, kind: str, hexadecimal: bool = False) -> Column:
    """Keyed permutation of all texts of one shape: digits stay digits and letters keep their case.

    The halves take turns; each is moved on, character by character, by noise from the other.
    """
    half = F.floor(F.length(x) / 2).cast("int")

    def step(s: Column, i: Column) -> Column:
        left = i % 2 == 0
        noise = _digest(key, F.lit(kind), i, F.when(left, s["r"]).otherwise(s["l"]))
        moved = F.transform(F.array(noise), lambda z: F.array_join(F.transform(
            F.split(F.when(left, s["l"]).otherwise(s["r"]), ""), lambda c, at: _turned(c, F.xxhash64(z, at), hexadecimal)), ""))
        return F.transform(moved, lambda m: F.struct(F.when(left, m).otherwise(s["l"]).alias("l"), F.when(left, s["r"]).otherwise(m).alias("r")))[0]
    end = F.aggregate(F.sequence(F.lit(0), F.lit(TEXT_ROUNDS - 1)),
                      F.struct(F.substr(x, F.lit(1), half).alias("l"), F.substr(x, half + 1).alias("r")), step)
    return F.transform(F.array(end), lambda s: F.concat(s["l"], s["r"]))[0]


def _secret(x: Column, key: str) -> Column:
    """The name, the quotes and the shape stay."""
    head = F.regexp_extract(x, f"^(?:AKIA|{SECRET_NAME})[\"']?", 0)
    rest = F.substr(x, F.length(head) + 1)
    value = F.regexp_replace(rest, "[\"']$", "")
    return F.concat(head, permuted_text(value, key, "secret"), F.substr(rest, F.length(value) + 1))


def _mail(x: Column, key: str) -> Column:
    """Mailbox and domain are permuted apart, so addresses of one domain still share one; its last part stays."""
    domain = F.substring_index(x, "@", -1)
    top = F.substring_index(domain, ".", -1)
    return F.concat(permuted_text(F.substring_index(x, "@", 1), key, "mailbox"), F.lit("@"),
                    permuted_text(F.substr(domain, F.lit(1), F.length(domain) - F.length(top) - 1), key, "domain"), F.lit("."), top)


def account_remainder(x: Column) -> Column:
    """Remainder modulo 97 of an account number, its first four characters moved to the end, A to Z read as 10 to 35."""
    return F.aggregate(F.split(F.concat(F.substr(x, F.lit(5)), F.left(x, F.lit(4))), ""), F.lit(0), lambda a, c: (
        F.when(c.rlike("[0-9]"), a * 10 + c.cast("int")).otherwise(a * 100 + F.ascii(c) - 55) % 97))


def _account(x: Column, key: str) -> Column:
    """The country stays, the number is permuted, the check digits are computed anew."""
    plain = F.replace(x, F.lit(" "), F.lit(""))
    country = F.left(x, F.lit(2))
    body = permuted_text(F.substr(plain, F.lit(5)), key, "account")
    new = F.transform(F.array(body), lambda b: F.concat(country, _pad(98 - account_remainder(F.concat(country, F.lit("00"), b)), 2), b))
    spaced = F.transform(new, lambda n: F.when(x.contains(" "), F.regexp_replace(n, "(.{4})(?=.)", "$1 ")).otherwise(n))[0]
    return F.when(account_remainder(plain) == 1, spaced).otherwise(x)


def pseudonym(x: Column, key: str = DEFAULT_KEY) -> Column:
    """The pseudonym of one matched value."""
    whole = lambda p: x.rlike(f"^(?:{p})$")
    return (F.when(whole(SECRET), _secret(x, key))
            .when(F.instr(x, "@") > 0, _mail(x, key))
            .when(whole(ACCOUNT), _account(x, key))
            .when(whole(LONG_ADDRESS), permuted_text(F.lower(x), key, "long address", hexadecimal=True))
            .when(whole(PHONE), _phone(x, key))
            .when(whole(DATE), _date(x, key))
            .when(whole(SHORT_YEAR), _short_date(x, key))
            .when(whole(NAMED_DATE), _named_date(x, key))
            .when(whole(SOCIAL), _social(x, key))
            .when(whole(ADDRESS), _address(x, key))
            .otherwise(_card(x, key)))


def pseudonymise(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """`docs` with personal values in `text` replaced; every other column and every row stay.

    Null texts stay null, texts without such values stay as they are.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    between = F.split("text", ANY, -1)
    new = F.array_join(F.flatten(F.zip_with(between, F.transform(found, lambda x: pseudonym(x, key)),
                                            lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return docs.withColumn("text", F.when(F.col("text").rlike(ANY), new).otherwise(F.col("text")))


def pseudonymise_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{base_dir}/documents.parquet"))
