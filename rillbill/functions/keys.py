"""The six-and-three digit account number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_WIDTH = 6
SEQUENCE_WIDTH = 3


def account_number(cust_no: Column | str, cust_sequence: Column | str) -> Column:
    """`NNNNNN-NNN`: cust_no zero-padded to six characters, a hyphen, cust_sequence padded to three.

    NULL when either part is NULL or has more digits than its width, because `lpad` would silently
    truncate it. A non-NULL number maps back to exactly one (cust_no, cust_sequence), so joins can use
    the integer pair wherever the number is not NULL.
    """
    no = F.col(cust_no).cast("string") if isinstance(cust_no, str) else cust_no.cast("string")
    seq = F.col(cust_sequence).cast("string") if isinstance(cust_sequence, str) else cust_sequence.cast("string")
    fits = (F.length(no) <= NUMBER_WIDTH) & (F.length(seq) <= SEQUENCE_WIDTH)
    return F.when(fits, F.concat(F.lpad(no, NUMBER_WIDTH, "0"), F.lit("-"), F.lpad(seq, SEQUENCE_WIDTH, "0")))


def has_account_number(cust_no: str = "cust_no", cust_sequence: str = "cust_sequence") -> Column:
    """True where `account_number` is not NULL, without building the text."""
    return ((F.length(F.col(cust_no).cast("string")) <= NUMBER_WIDTH)
            & (F.length(F.col(cust_sequence).cast("string")) <= SEQUENCE_WIDTH))
