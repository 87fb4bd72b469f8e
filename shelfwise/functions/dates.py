"""Listing-date reading: find a date among detail texts and type it.

Product pages print the first-available date in the site's language
(``5. März 2021``, ``3 Sept. 2020``, ``March 5, 2021``).  The first text that
holds a day-month-year date (preferred) or a month-day-year date wins; dots
are dropped, month names are put into English and the result is cast to a
DATE.  All native expressions: higher-order functions over short arrays.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"(?U)\d{1,2}[.,]? \w{1,20}[.,]? \d{4}"
MONTH_DAY_YEAR = r"(?U)\w{1,20}[.,]? \d{1,2}[.,]? \d{4}"

# Month names of the German, Spanish, French and Italian sites, and their
# English names (matched case-sensitively, word by word); "Sept" is the
# abbreviation English date parsing does not know.  Italian shares "marzo"
# and "agosto" with Spanish and "novembre" with French.
MONTHS_TO_ENGLISH = {
    "Januar": "January", "Februar": "February", "März": "March", "April": "April",
    "Mai": "May", "Juni": "June", "Juli": "July", "August": "August",
    "September": "September", "Oktober": "October", "November": "November", "Dezember": "December",
    "enero": "January", "febrero": "February", "marzo": "March", "abril": "April",
    "mayo": "May", "junio": "June", "julio": "July", "agosto": "August",
    "septiembre": "September", "octubre": "October", "noviembre": "November", "diciembre": "December",
    "janvier": "January", "février": "February", "mars": "March", "avril": "April",
    "mai": "May", "juin": "June", "juillet": "July", "août": "August",
    "septembre": "September", "octobre": "October", "novembre": "November", "décembre": "December",
    "gennaio": "January", "febbraio": "February", "aprile": "April", "maggio": "May",
    "giugno": "June", "luglio": "July", "settembre": "September", "ottobre": "October",
    "dicembre": "December",
    "Sept": "Sep",
}

DATE_FORMATS = ("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy", "MMMM d yyyy", "MMM d yyyy", "d MMMM, yyyy", "d MMM, yyyy")


def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTHS_TO_ENGLISH.items())])


def first_date_text(candidates: Column) -> Column:
    """The date found in the first candidate text that holds one, NULL if none does."""
    found = F.transform(
        candidates,
        lambda t: F.coalesce(F.regexp_substr(t, F.lit(DAY_MONTH_YEAR)), F.regexp_substr(t, F.lit(MONTH_DAY_YEAR))),
    )
    return F.try_element_at(F.filter(found, lambda x: x.isNotNull()), F.lit(1))


def english_date_text(text: Column) -> Column:
    """Drop dots and put month names into English: ``5. März 2021`` -> ``5 March 2021``."""
    months = _month_map()
    words = F.split(F.regexp_replace(text, r"\.", ""), " ")
    words = F.filter(words, lambda w: w != "")

    def english(word: Column) -> Column:
        named = F.try_element_at(months, F.rtrim(word, F.lit(",")))
        return F.coalesce(F.when(word.endswith(","), F.concat(named, F.lit(","))).otherwise(named), word)

    return F.array_join(F.transform(words, english), " ")


def listed_text(candidates: Column) -> Column:
    return english_date_text(first_date_text(candidates))


def to_listed_date(text: Column) -> Column:
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
