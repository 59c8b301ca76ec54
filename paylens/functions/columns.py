"""Scalar column expressions.

Every function returns a native :class:`~pyspark.sql.Column`, so the work stays
inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction; an optional exponent.  No thousands separators.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: ColumnOrName) -> Column:
    """Text to double; anything that is not a plain decimal number is NULL.

    Surrounding spaces are ignored.  '*', '#', '1,234' and NULL give NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def to_time(c: ColumnOrName) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to a zone-less timestamp; any other text or an impossible date is NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text.try_cast("timestamp_ntz"))


def extract_seniority(title: ColumnOrName) -> Column:
    """Senior / Junior / Mid from a free job title, by substring of the lower-cased text.

    'senior', 'lead', 'principal' or 'sr.' give Senior; else 'junior', 'jr.',
    'jr ' or 'entry' give Junior; anything else, NULL included, is Mid.
    """
    t = F.lower(_col(title))
    senior = t.contains("senior") | t.contains("lead") | t.contains("principal") | t.contains("sr.")
    junior = t.contains("junior") | t.contains("jr.") | t.contains("jr ") | t.contains("entry")
    return F.when(senior, "Senior").when(junior, "Junior").otherwise("Mid")


def simplify_ed(c: ColumnOrName) -> Column:
    """Education answer to Bachelor's / Graduate+ / No Degree; NULL is Other (case-sensitive)."""
    e = _col(c)
    return (
        F.when(e.isNull(), "Other")
        .when(e.contains("Bachelor"), "Bachelor's")
        .when(e.contains("Master") | e.contains("Ph.D") | e.contains("Professional"), "Graduate+")
        .otherwise("No Degree")
    )


# Ordinal of the full education answer, by its leading words.
ED_ORDINAL_PREFIXES: tuple[tuple[str, int], ...] = (
    ("Primary/elementary school", 0),
    ("Secondary school", 1),
    ("Bachelor's degree", 3),
    ("Master's degree", 4),
    ("Professional degree", 5),
)


def education_ordinal(c: ColumnOrName, default: int = 2) -> Column:
    """Ordinal of a full education answer; any other answer or NULL gives ``default``."""
    e = _col(c)
    out = None
    for prefix, value in ED_ORDINAL_PREFIXES:
        cond = e.startswith(prefix)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default).cast("int")


# One quoted Python string item: single- or double-quoted, backslash escapes allowed.  Possessive
# repeats never step back, so the depth of the match does not grow with the text.
_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
LIST_LITERAL = rf"^\s*+\[\s*+(?:{_ITEM}(?:\s*+,\s*+{_ITEM})*+\s*+,?+\s*+)?+\]\s*+$"
_ITEM_CAPTURE = r"""'((?:[^'\\]++|\\.)*+)'|"((?:[^"\\]++|\\.)*+)\""""
# Escapes of a string literal; the backslash itself is set aside first and put back last.
_ESCAPES = ((r"\\\\", "\x00"), (r"\\n", "\n"), (r"\\t", "\t"), (r"\\r", "\r"), (r"\\(['\"])", "$1"), ("\x00", r"\\"))


def _unescape(item: Column) -> Column:
    for pattern, plain in _ESCAPES:
        item = F.regexp_replace(item, pattern, plain)
    return item


def parse_skills(c: ColumnOrName) -> Column:
    """Python list-literal text such as ``['sql', 'power bi']`` to an array of items.

    NULL or malformed text (unquoted items, cut-off text) gives an empty array,
    never NULL.  Items keep their order; backslash escapes are undone.
    """
    text = _col(c)
    single = F.regexp_extract_all(text, F.lit(_ITEM_CAPTURE), 1)
    double = F.regexp_extract_all(text, F.lit(_ITEM_CAPTURE), 2)
    # Each match fills exactly one of the two groups; pick the filled one.
    raw_items = F.zip_with(
        single,
        double,
        lambda s, d: F.when(s != "", s).otherwise(d),
    )
    unescaped = F.transform(raw_items, _unescape)
    return F.when(text.rlike(LIST_LITERAL), unescaped).otherwise(F.array().cast("array<string>"))


def first_token(c: ColumnOrName, sep: str = ";") -> Column:
    """First item of a ``sep``-joined answer with surrounding white space (tabs too) removed."""
    head = F.substring_index(_col(c), sep, 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def split_tokens(c: ColumnOrName, sep: str = ";") -> Column:
    """Multi-select answer to an array of trimmed items; NULL gives NULL."""
    return F.transform(F.split(_col(c), sep), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))


def has_token(c: ColumnOrName, token: str | Column, match: str = "substring") -> Column:
    """True when the text contains ``token`` (``substring``) or the array holds it (``exact``).

    NULL input is false.
    """
    tok = F.lit(token) if isinstance(token, str) else token
    if match == "exact":
        return F.coalesce(F.array_contains(_col(c), tok), F.lit(False))
    return F.coalesce(_col(c).contains(tok), F.lit(False))


# Experience bands: upper bound (inclusive) and label, in order.
EXP_BANDS: tuple[tuple[float, str], ...] = ((2, "0-2"), (5, "3-5"), (10, "6-10"), (20, "11-20"))
EXP_BAND_LABELS: tuple[str, ...] = ("0-2", "3-5", "6-10", "11-20", "20+")


def exp_band(years: ColumnOrName) -> Column:
    """Years of experience to a band; above 20 (and missing) is '20+'."""
    y = _col(years)
    out = None
    for upper, label in EXP_BANDS:
        out = F.when(y <= upper, label) if out is None else out.when(y <= upper, label)
    return out.otherwise("20+")


def cut(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands ``(edges[i], edges[i+1]]`` labelled ``labels[i]``; outside is NULL."""
    x = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def band_order(c: ColumnOrName, labels: Sequence[str]) -> Column:
    """1-based position of a band label among ``labels``; NULL if absent."""
    return map_values(c, {label: i + 1 for i, label in enumerate(labels)}).cast("int")


def direction(diff: ColumnOrName, positive: str, negative: str) -> Column:
    """Direction label of a signed difference; zero takes the positive label, NULL stays NULL."""
    d = _col(diff)
    return F.when(d >= 0, positive).when(d < 0, negative)


def round_even(c: ColumnOrName, digits: int = 0, unit: float = 1.0) -> Column:
    """Optionally scale by ``1/unit``, then round half to even at ``digits`` decimals.

    ``rint`` rounds the scaled binary value half to even, the same as numpy.
    """
    x = _col(c) / unit if unit != 1.0 else _col(c)
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * scale) / scale


def money(c: ColumnOrName) -> Column:
    """Whole-dollar text with thousands separators, e.g. '$112,500'; an em dash for NULL."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("—")).otherwise(F.concat(F.lit("$"), F.format_number(x, 0)))


def map_values(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Exact dictionary lookup of a column through a literal map; unmatched gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    looked = F.try_element_at(F.create_map(*pairs), _col(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def feature_name(token: ColumnOrName, prefix: str = "lang_") -> Column:
    """Safe feature name of a survey answer item.

    Lower case; '/', space and '-' become '_'; '#' 'sharp', '+' 'plus',
    '.' 'dot'; parentheses and commas are removed; then one pass of '__' to '_'.
    """
    t = F.lower(_col(token))
    t = F.translate(t, "/ -", "___")
    t = F.replace(t, F.lit("#"), F.lit("sharp"))
    t = F.replace(t, F.lit("+"), F.lit("plus"))
    t = F.replace(t, F.lit("."), F.lit("dot"))
    t = F.translate(t, "(),", "")
    t = F.replace(t, F.lit("__"), F.lit("_"))
    return F.concat(F.lit(prefix), t)


def feature_name_py(token: str, prefix: str = "lang_") -> str:
    """Driver-side twin of :func:`feature_name` for vocabulary items already collected."""
    t = token.lower()
    for ch in "/ -":
        t = t.replace(ch, "_")
    t = t.replace("#", "sharp").replace("+", "plus").replace(".", "dot")
    for ch in "(),":
        t = t.replace(ch, "")
    return prefix + t.replace("__", "_")


# Readable words for the features of the advert model, by the start of their name.
FEATURE_WORDS = {"job_title_short_": "Job title: ", "seniority_": "Seniority: ", "job_country_grp_": "Location: "}
FLAG_WORDS = {"job_work_from_home": "Remote / Work from home", "job_no_degree_mention": "No degree requirement"}


def feature_label(name: str, titles: Sequence[str]) -> str:
    """An advert model's feature in words; a feature outside the known kinds keeps its name."""
    if name in FLAG_WORDS:
        return FLAG_WORDS[name]
    if name.startswith("skill_"):
        return "Skill: " + name.removeprefix("skill_").upper()
    for start, words in FEATURE_WORDS.items():
        rest = name.removeprefix(start)
        known = {"job_title_short_": titles, "seniority_": ("Junior", "Mid", "Senior")}.get(start, (rest,))
        if rest != name and rest in known:
            return words + rest
    return name


def decode_one_hot(columns: Sequence[str], prefix: str) -> Column:
    """Name of the row's largest column, the first of equals, without ``prefix``; NULL where all are NULL.

    Turns the 0/1 columns that encode one choice back into that choice.
    """
    values = F.array(*(F.col(f"`{name}`").cast("double") for name in columns))
    names = F.array(*(F.lit(name.removeprefix(prefix)) for name in columns))
    return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
