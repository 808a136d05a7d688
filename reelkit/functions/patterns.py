"""Regular expressions for the free-text infobox fields.

All patterns are Java regular expressions as used by ``rlike``,
``regexp_extract`` and ``regexp_replace``.  ``(?U)`` makes ``\\s`` match
Unicode white space such as the no-break space that scraped pages carry,
and ``(?d)`` makes ``.`` stop only at ``\\n``, which is how the patterns are
meant to read.  Digits are written ``[0-9]`` so that a match always casts.
"""

# English month names, as they appear in release dates.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ALT = "(?:" + "|".join(MONTHS) + ")"

# Money.  Form A: a dollar amount with a scale word (million, billion and
# the common misspellings millon, billon).  Form B: a dollar amount with
# digit groups, not followed by one space and a scale word.
MONEY_FORM_A = r"\$\s*[0-9]+\.?[0-9]*\s*[mb]illi?on"
MONEY_FORM_B = r"\$\s*[0-9]{1,3}(?:[,\.][0-9]{3})+(?!\s[mb]illi?on)"

# A dollar range such as "$10-12 million": from the first dollar sign to the
# last dash not followed by a lowercase letter, replaced by a dollar sign.
MONEY_RANGE = r"(?dU)\$.*[-—–](?![a-z])"

# Citation marks such as "[3]" and the white space after them.
CITATION = r"(?U)\[[0-9]+\]\s*"

# Release dates, tried in this order at each position.
DATE_FORM_1 = MONTH_ALT + r"\s[123][0-9],\s[0-9]{4}"
DATE_FORM_2 = r"[0-9]{4}.[01][0-9].[123][0-9]"
DATE_FORM_3 = MONTH_ALT + r"\s[0-9]{4}"
DATE_FORM_4 = r"[0-9]{4}"

# Release dates with a capture group per part: 1-3 form 1 (month, day,
# year), 4-6 form 2 (year, month, day), 7-8 form 3 (month, year), 9 form 4.
DATE_PARTS = (
    "(?dU)"
    r"(?:(" + MONTH_ALT + r")\s([123][0-9]),\s([0-9]{4}))"
    r"|(?:([0-9]{4}).([01][0-9]).([123][0-9]))"
    r"|(?:(" + MONTH_ALT + r")\s([0-9]{4}))"
    r"|([0-9]{4})"
)

# Running time: hours with optional minutes (groups 1, 2) or minutes (group 3).
DURATION = r"(?U)([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"

# A running time that starts with a minutes form, ignoring case.
MINUTES_PREFIX = r"(?iU)^[0-9]*\s*m"

# The imdb key: tt and seven digits.
IMDB_ID = r"tt[0-9]{7}"

# A plain decimal number: sign, digits, optional fraction and exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A whole number: sign and digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# A date as YYYY-MM-DD.
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Text that is empty after removing white space (Unicode spaces and the
# ASCII separator controls included).
BLANK = r"(?U)^[\s\x1c-\x1f]*$"


def ci(pattern: str) -> str:
    """The pattern with case ignored (Unicode aware)."""
    return "(?iU)" + pattern
