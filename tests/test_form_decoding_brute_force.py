"""The form decoder against a plain Python decoder on generated request bodies.

The bodies are random text built for the test, not real requests.
"""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream import schemas
from shopstream.operators import collector


def reference_decode(body: str) -> tuple[str | None, str | None]:
    for field in body.split("&"):
        name, _, value = field.partition("=")
        if name == "logString":
            break
    else:
        return None, "no_field"
    out, i = bytearray(), 0
    while i < len(value):
        ch = value[i]
        if ch == "+":
            out += b" "
            i += 1
        elif ch == "%":
            pair = value[i + 1 : i + 3]
            if len(pair) < 2 or any(c not in string.hexdigits for c in pair):
                return None, "bad_escape"
            out.append(int(pair, 16))
            i += 3
        else:
            out += ch.encode("utf-8")
            i += 1
    try:
        return out.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_escape"


_escape = st.integers(0, 255).map(lambda b: f"%{b:02X}")
_utf8 = st.characters(min_codepoint=0x80, max_codepoint=0x2FFF).map(
    lambda c: "".join(f"%{b:02x}" for b in c.encode("utf-8"))
)
_piece = st.one_of(
    st.sampled_from(["%", "%z", "%+1", "%-0", "%4", "+", "a", "é", "{", '"', "=", "%EF%BF%BD", "�", " "]),
    _escape,
    _utf8,
    st.text(alphabet=string.ascii_letters + string.digits, max_size=4),
)
_value = st.lists(_piece, max_size=8).map("".join)
_field = st.one_of(
    _value.map(lambda v: f"logString={v}"),
    st.just("logString"),
    _value.map(lambda v: f"v={v}"),
    _value.map(lambda v: f"xlogString={v}"),
)
_body = st.lists(_field, max_size=3).map("&".join)


@settings(max_examples=4, deadline=None)
@given(st.lists(_body, min_size=100, max_size=200))
def test_decoder_matches_plain_python(spark, bodies):
    rows = [(i, 0, None, b) for i, b in enumerate(bodies)]
    decoded = collector.decode_requests(spark.createDataFrame(rows, schemas.LOG_REQUESTS)).collect()
    for row in decoded:
        body = bodies[row["request_id"]]
        assert (row["payload"], row["reject_reason"]) == reference_decode(body), body
