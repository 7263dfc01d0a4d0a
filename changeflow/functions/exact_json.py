r"""Taking JSON values through VARIANT without changing them.

VARIANT holds numbers of up to 38 digits and doubles, and no halves of surrogate
pairs.  Where a text has others, they are marked before it is parsed: a number
becomes a string that starts with U+0002, and an escape ``\uD800`` becomes U+0001
and the text ``D800``.  Both characters are written as escapes, as JSON demands,
and escapes of theirs that the text itself has are marked too, so every one of
them in the rendered value is a mark and can be turned back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text without numbers of more than 38 digits or with an exponent, and without halves of surrogate pairs.
# Text inside strings can look like one; marking such a body changes nothing.  The pattern runs once
# over the whole text, as every body is looked at: a search would start anew at each character.
_KEPT = (r"\A(?:[^0-9\\]++|[0-9](?![0-9.]{38})[0-9.]*+(?!(?<=[0-9])[eE][-+]?[0-9])"
         r"|\\(?!u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F])"
         r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2}\\)u[dD][c-fC-F]))*+\z")
# All patterns go on where the last match ended (\G) and never back (possessive), so an escaped
# backslash is never taken for the start of an escape, nor text in a string for a number.
_ESCAPE = r"(?s)\G((?:[^\\]++|\\(?!u(?:[dD][89a-fA-F]|000[12])).)*+)\\u"
_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][-+.0-9eE]*+)'
_MARKED_NUMBER = r'"\\u0002([-+.0-9eE]++)"'
_MARKED_ESCAPE = r"(?s)\G((?:[^\\]++|\\(?!u0001).)*+)\\u0001"


def changes_as_variant(text: Column) -> Column:
    """Whether a JSON text may hold a value that VARIANT changes."""
    return ~text.rlike(_KEPT)


def marked(text: Column) -> Column:
    """A JSON text whose numbers and surrogate escapes are strings that VARIANT keeps."""
    return F.regexp_replace(F.regexp_replace(text, _ESCAPE, r"$1\\u0001"), _NUMBER, r'$1"\\u0002$2"')


def restored(rendered: Column) -> Column:
    """The JSON text of a value parsed from :func:`marked` text, as it was before."""
    return F.regexp_replace(F.regexp_replace(rendered, _MARKED_NUMBER, "$1"), _MARKED_ESCAPE, r"$1\\u")
