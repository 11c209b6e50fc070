"""Whitespace tokenising.

A token is a maximal run of characters other than the six ASCII whitespace
characters: space, tab, line feed, vertical tab, form feed and carriage return.
Any other character, including punctuation and Unicode spaces such as U+3000,
belongs to tokens.  Empty tokens (from leading or trailing blanks) are dropped.
"""

# Java regular expressions: one whitespace character (the six ASCII ones), one
# token character (anything else), and one run of whitespace.
SPACE = r"[ \t\n\x0B\f\r]"
WORD = r"[^ \t\n\x0B\f\r]"
WHITESPACE = SPACE + "+"

#: The six characters themselves, for functions that take a set of characters.
BLANKS = " \t\n\x0b\f\r"
