"""Field lists, page layout constants and the raw and typed record schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Prefix of every element id on a parcel detail page.
DETAIL_PREFIX = "mainModuleContainer_1855_1856_ctl00_ctl00_p1"

# The 23 scalar fields of a detail record and the slot that holds each one,
# in the order of the exported record.
DETAIL_SLOTS = [
    ("header", "f1_r8_c1"),
    ("district", "f1_r1_c2"),
    ("idnumber", "f1_r1_c4"),
    ("name", "f1_r17_c2"),
    ("location", "f1_r16_c2"),
    ("area", "f1_r2_c2"),
    ("source", "f1_r2_c4"),
    ("use", "f1_r3_c2"),
    ("supply", "f1_r3_c4"),
    ("duration", "f1_r19_c2"),
    ("industry", "f1_r19_c4"),
    ("grade", "f1_r20_c2"),
    ("price", "f1_r20_c4"),
    ("holder", "f1_r9_c2"),
    ("plot_ratio_minimum", "f2_r1_c2"),
    ("plot_ratio_maximum", "f2_r1_c4"),
    ("time4handover_plan", "f1_r21_c4"),
    ("time4commencement_plan", "f1_r22_c2"),
    ("time4completion_plan", "f1_r22_c4"),
    ("time4commencement_reality", "f1_r10_c2"),
    ("time4completion_reality", "f1_r10_c4"),
    ("approvedby", "f1_r14_c2"),
    ("date4sign", "f1_r14_c4"),
]
DETAIL_FIELDS = [f for f, _ in DETAIL_SLOTS]

# Planned and actual milestone dates, where 1900-01-01 stands for "no date".
MILESTONE_FIELDS = [
    "time4handover_plan",
    "time4commencement_plan",
    "time4completion_plan",
    "time4commencement_reality",
    "time4completion_reality",
]
DATE_FIELDS = MILESTONE_FIELDS + ["date4sign"]

# Decimal fields and their (precision, scale).
DECIMAL_FIELDS = {
    "area": (18, 6),
    "duration": (6, 2),
    "price": (20, 4),
    "plot_ratio_minimum": (10, 4),
    "plot_ratio_maximum": (10, 4),
}

# Column order of a typed detail record (fetch metadata added by callers).
TYPED_RECORD_FIELDS = [
    "header", "district", "idnumber", "name", "location", "area", "source", "use",
    "supply", "duration", "industry", "grade", "price", "paid_plan", "holder",
    "plot_ratio_minimum", "plot_ratio_maximum", "time4handover_plan",
    "time4commencement_plan", "time4completion_plan", "time4commencement_reality",
    "time4completion_reality", "approvedby", "date4sign", "url",
]

# The eight fields of a listing row.
LISTING_FIELDS = ["serial_number", "district", "location", "link", "area", "use", "supply", "date"]
# Listing cell texts, in grid order.
LISTING_CELLS = ["district", "area", "use", "supply", "date"]

RAW_PLAN = T.ArrayType(
    T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ])
)
TYPED_PLAN = T.ArrayType(
    T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("amount", T.DecimalType(20, 4)),
        T.StructField("note", T.StringType()),
    ])
)

# Land origin classes derived from the source slot.
SOURCE_EXISTING = "现有建设用地"
SOURCE_NEW = "新增建设用地"
SOURCE_NEW_FROM_STOCK = "新增建设用地(来自存量库)"
# Suffix that completes an approving authority's name ("People's Government").
AUTHORITY_SUFFIX = "人民政府"
# Placeholder the portal shows for a missing milestone date.
SENTINEL_DATE = "1900-01-01"
# Separator between code and name in a resolved category, and around free text.
CODE_MARK = "▓"
