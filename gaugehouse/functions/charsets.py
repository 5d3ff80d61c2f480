"""Charset decoding that returns null for invalid bytes instead of raising or substituting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# TIS-620 is ASCII plus these bytes, which map in order onto the Unicode Thai block.
_THAI_BYTES = [*range(0xA1, 0xDB), *range(0xDF, 0xFC)]
_THAI_CODE_POINT_OFFSET = 0x0E01 - 0xA1
# Both patterns match the input decoded as Latin-1, i.e. one character per byte.
_VALID_TIS_620 = r"\A[\x00-\x7F\xA1-\xDA\xDF-\xFB]*+\z"
_VALID_UTF_16LE = r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z"


def try_decode(raw: Column, encoding: Column) -> Column:
    """Decode bytes as ``UTF-8``, ``UTF-16LE`` or ``TIS-620``, according to each row's encoding.

    Spark's built-in ``decode`` fails the job on a single invalid byte and does not support TIS-620.
    """
    latin1 = F.decode(raw, "ISO-8859-1")
    thai = F.translate(
        latin1,
        "".join(chr(byte) for byte in _THAI_BYTES),
        "".join(chr(byte + _THAI_CODE_POINT_OFFSET) for byte in _THAI_BYTES),
    )
    return (
        F.when(encoding == "UTF-8", F.try_validate_utf8(raw.cast("string")))
        .when(
            (encoding == "UTF-16LE") & latin1.rlike(_VALID_UTF_16LE),
            F.decode(raw, "UTF-16LE"),
        )
        .when((encoding == "TIS-620") & latin1.rlike(_VALID_TIS_620), thai)
    )
