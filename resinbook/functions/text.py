"""Text keys and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin lower-case letters grouped by the base letter they lose
# their accent to.
ACCENTS_BY_BASE = {
    "a": "àáâãäåāăą", "c": "çćĉċč", "d": "ďđ", "e": "èéêëēĕėęě", "g": "ĝğġģ", "h": "ĥħ",
    "i": "ìíîïĩīĭįı", "j": "ĵ", "k": "ķ", "l": "ĺļľŀł", "n": "ñńņň", "o": "òóôõöøōŏő",
    "r": "ŕŗř", "s": "śŝşš", "t": "ţťŧ", "u": "ùúûüũūŭůűų", "w": "ŵ", "y": "ýÿŷ", "z": "źżž",
}
ACCENTED = "".join(ACCENTS_BY_BASE.values())
UNACCENTED = "".join(base * len(letters) for base, letters in ACCENTS_BY_BASE.items())
# Ligatures and letters that map to two base letters.
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def ci(col) -> Column:
    """Case-insensitive comparison key: lower-cased text, blanks kept."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def product_slug(text: Column) -> Column:
    """Slug used for products and gallery items.

    Lower-case; accented Latin letters lose their accents; '&' becomes ' and ';
    anything but letters, digits, blanks and hyphens is dropped; trimmed; each
    run of blanks or hyphens becomes one hyphen.
    """
    s = F.translate(F.lower(text), ACCENTED, UNACCENTED)
    for src, dst in LIGATURES.items():
        s = F.replace(s, F.lit(src), F.lit(dst))
    s = F.replace(s, F.lit("&"), F.lit(" and "))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}\s-]", "")
    s = F.trim(F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.regexp_replace(s, r"[\s-]+", "-")


def project_slug(text: Column) -> Column:
    """Slug used for projects: lower-case, each run outside a-z0-9 becomes one
    hyphen, then one leading and one trailing hyphen are dropped."""
    s = F.regexp_replace(F.lower(text), r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-|-$", "")
