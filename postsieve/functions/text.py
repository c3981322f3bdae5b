"""Line splitting, whitespace trimming and Markdown section extraction."""

from postsieve.functions.sql import literal

# Characters with the Unicode White_Space property. This excludes the byte order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def split_lines(text: str) -> str:
    """Split the text into lines on CRLF, CR or LF only."""
    return rf"split({text}, r'\r\n?|\n')"


def is_ascii(text: str) -> str:
    return f"char_length({text}) = octet_length({text})"


def extract_markdown_section(body: str, heading: str) -> str:
    """Extract the stripped text under a level-3 heading, or an empty string if there is none.

    The heading is matched literally and is case-sensitive. A matched section is never empty: a blank
    section captures the next heading and its text.
    """
    pattern = rf"(?dms)^### \Q{heading}\E{SPACE}*\n{SPACE}*(.+?)(?=\n### |\z)"
    return strip(f"coalesce(regexp_extract({body}, {literal(pattern)}, 1), '')")
