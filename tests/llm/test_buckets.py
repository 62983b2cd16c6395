import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.buckets import IDS, RecordLayout

RECORDS = RecordLayout(doc=IDS, place="u2")


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-2, 2),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 2**16 - 1),
        )
    )
)
def test_round_trip_preserves_record_order_within_buckets(records):
    packed = RECORDS.pack(*np.array(records, np.int64).reshape(-1, 3).T)
    unpacked = zip(*(field.tolist() for field in RECORDS.unpack(packed)))
    assert list(unpacked) == [
        record[1:] for record in sorted(records, key=lambda record: record[0])
    ]


def test_strictly_increasing_ids_compress_to_under_one_byte_each():
    doc_ids = 10**15 + np.random.default_rng(0).integers(1, 9, 10_000).cumsum()
    assert RECORDS.pack(np.zeros_like(doc_ids), doc_ids, np.zeros_like(doc_ids))[
        "doc"
    ].nbytes < len(doc_ids)
