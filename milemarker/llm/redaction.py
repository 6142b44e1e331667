"""Replacing spans of a text by a placeholder, in DataFrame functions alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide

PLACEHOLDER = "[REDACTED]"

_CHUNK = 256


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with a placeholder for each run of overlapping or touching spans, sorted by start.

    A substring is found by counting code points from the start, which is quadratic for a long text
    with many spans. So the text is cut once into chunks, and each stretch in the clear is taken
    from the chunks that it touches. Time and memory are then linear in the text.
    """

    def clear_parts(chunks: Column) -> Column:
        # With starts and ends sorted apart, text is clear from the k-th end to the next start.
        ends = F.concat(F.array(F.lit(-1)), F.sort_array(spans["end"]))
        starts = F.concat(
            spans["start"], F.array(F.size(chunks).cast("long") * _CHUNK + 1)
        )
        gaps = F.arrays_zip(ends.alias("begin"), starts.alias("stop"))

        def part(gap: Column) -> Column:
            begin = F.greatest(gap.begin, F.lit(0))
            first = integer_divide(begin, _CHUNK)
            last = integer_divide(gap.stop, _CHUNK)
            touched = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substring(touched, begin % _CHUNK + 1, gap.stop - begin)

        return F.transform(F.filter(gaps, lambda gap: gap.begin < gap.stop), part)

    # The one-element array has the text cut once, not once per gap.
    chunked = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}+"), 0))
    return F.array_join(F.flatten(F.transform(chunked, clear_parts)), PLACEHOLDER)
