"""Reason codes for quarantining staged rows."""

from bindery.operators.rules import NULL_FIELD, IssueReason
from bindery.schemas import (
    MAX_SCORE,
    MAX_TITLE_LENGTH,
    MAX_USER_ID_LENGTH,
    MIN_SCORE,
    MIN_YEAR,
)

MISSING_IDENTIFIER = IssueReason("missing_identifier", "The record names no book.")
UNSUPPORTED_ASIN = IssueReason(
    "unsupported_asin",
    "The book is named by a shop code; the model holds only ISBN-10s.",
)
INVALID_ISBN10 = IssueReason(
    "invalid_isbn10", "The ISBN-10 is malformed or has the wrong check character."
)
INVALID_USER_ID = IssueReason(
    "invalid_user_id", f"The user id must have 1 to {MAX_USER_ID_LENGTH} characters."
)
INVALID_SCORE = IssueReason(
    "invalid_score", f"The score is not a plain number from {MIN_SCORE} to {MAX_SCORE}."
)
INVALID_REVIEW_DATE = IssueReason(
    "invalid_review_date", "The review date is no real day written as YYYY-MM-DD."
)
INVALID_HELPFULNESS = IssueReason(
    "invalid_helpfulness",
    "The vote counts are unreadable or contradict each other; both were emptied.",
    NULL_FIELD,
)
INVALID_PUBLISHED_YEAR = IssueReason(
    "invalid_published_year",
    f"The year is unreadable, before {MIN_YEAR} or too far ahead; it was emptied.",
    NULL_FIELD,
)
MISSING_TITLE = IssueReason(
    "missing_title", "The record has no title, which is its only link to a book."
)
UNMATCHED_TITLE = IssueReason(
    "unmatched_title", "No rating ties this title to an ISBN."
)
AMBIGUOUS_TITLE = IssueReason(
    "ambiguous_title_mapping", "The ratings tie this title to several ISBNs."
)
DUPLICATE_RATING = IssueReason(
    "duplicate_user_book_rating", "The same user has a newer rating of this book."
)
MISSING_BOOK_TITLE = IssueReason(
    "missing_book_title", "None of the feeds gives the rated book a title."
)
TITLE_TOO_LONG = IssueReason(
    "title_too_long",
    f"The rated book's title has more than {MAX_TITLE_LENGTH} characters.",
)
