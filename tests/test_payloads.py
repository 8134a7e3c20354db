"""Test JSON payloads with duplicate keys, unexpected entries and trailing text. Payloads and defects are synthetic."""

import pytest

from tests.builders import parse_timestamp
from tests.compare import assert_rows
from tickwright.operators.rows import create_local_dataframe
from tickwright.sources.messages import decode_quotes
from tickwright.sources.tables import SCHEMAS

SCORES = f"[0,1,[{','.join(['2'] * 13)}],null,0]"


def test_decode_quotes_drops_messages_with_trailing_text(spark):
    quote = '{"productName":"A","quote":1,"timestamp":1624392000000}'
    payloads = [
        f'{quote},"x":1',
        f'{quote},"whole":true}}',
        quote.replace("}", ',"quote":2,"x":{"k":1,"k":1}}'),
    ]
    rows = [
        (seq, parse_timestamp("10:00"), payload) for seq, payload in enumerate(payloads)
    ]
    messages = create_local_dataframe(spark, SCHEMAS["quote_messages"], rows)
    assert_rows(decode_quotes(messages).select("seq", "quote"), [(2, 2.0)])
