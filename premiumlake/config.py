"""Business constants and settings of the insurance warehouse.

Everything that a run can tune lives in frozen dataclasses so that a job is
fully described by its arguments.  Values that must stay as the business
defined them (labels, codes, band limits) are written out here once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class FeedSpec:
    """Layout of one delimited monthly feed."""

    name: str                 # feed name used in reports: customers, policies, holdings
    prefix: str               # file name prefix of the delivered files
    fields: tuple[str, ...]   # columns in file order
    period_field: str = "period"
    integer_fields: tuple[str, ...] = ()   # must be an optional minus and digits
    number_fields: tuple[str, ...] = ()    # optional minus, digits, optional point and digits
    narrow_fields: tuple[tuple[str, int], ...] = ()  # fields narrower than the file width

    @property
    def width(self) -> int:
        return len(self.fields)


# Width of every delivered text field.
FIELD_WIDTH = 50

# The three monthly feeds, with their columns in file (header) order.
CUSTOMERS = FeedSpec(
    name="customers",
    prefix="clientes_",
    fields=("customer_id", "agency_code", "segment_code", "period", "sex", "age",
            "geo_code", "income", "employment_code", "signup_date"),
    integer_fields=("age",),
    number_fields=("income",),
    narrow_fields=(("period", 6),),
)
POLICIES = FeedSpec(
    name="policies",
    prefix="seguros_",
    fields=("customer_id", "period", "product_code", "channel_code", "currency",
            "start_date", "end_date", "premium", "insured_capital", "commission"),
    number_fields=("premium", "insured_capital", "commission"),
)
HOLDINGS = FeedSpec(
    name="holdings",
    prefix="productos_",
    fields=("customer_id", "period", "flag_vip", "flag_vph", "flag_tc", "flag_aho",
            "flag_seg", "flag_sbs"),
)
FEEDS: tuple[FeedSpec, ...] = (CUSTOMERS, POLICIES, HOLDINGS)

# Columns and types of the stored fact and customer mart.
FACT_SCHEMA = """
    customer_id string, agency_code string, segment_code string, period string, sex string, age int, geo_code string,
    income decimal(18,2), employment_code string, signup_date string, age_band_id int, income_band_id int,
    product_code string, channel_code string, currency string, start_date string, end_date string,
    total_premium decimal(18,2), total_insured_capital decimal(18,2), total_commission decimal(18,2),
    flag_vip string, flag_vph string, flag_tc string, flag_aho string, flag_seg string, flag_sbs string"""
MART_SCHEMA = """
    customer_id string, recency int, frequency bigint, monetary decimal(18,2), tier string, age int, age_band string,
    generation string, sex string, geo_code string, department string, province string, district string,
    employment string, income decimal(18,2), income_band string, channel string, agency_code string,
    segment_code string, total_premium decimal(18,2), total_insured_capital decimal(18,2),
    total_commission decimal(18,2), flag_vip string, flag_vph string, flag_tc string, flag_aho string,
    flag_seg string, flag_sbs string"""

FLAG_COLUMNS = ("flag_vip", "flag_vph", "flag_tc", "flag_aho", "flag_seg", "flag_sbs")

# First month that a reload replaces.
DEFAULT_CUTOFF = "201011"

# Money is kept as exact decimals.
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Rates:
    """Conversion to soles.  Currencies not listed have no rate."""

    base: str = "PEN"
    to_base: tuple[tuple[str, str], ...] = (("PEN", "1"), ("USD", "3.79"))


DEFAULT_RATES = Rates()


@dataclass(frozen=True)
class Band:
    """An inclusive upper limit and the id and label of its band."""

    band_id: int
    upper: float | None   # None: everything above the previous limit
    label: str


@dataclass(frozen=True)
class BandSpec:
    """A banding with a special first band and inclusive upper limits."""

    name: str
    first: Band               # the "none" band
    bands: tuple[Band, ...]   # in ascending order of limit, the last one open


# Age bands: below 1 year is "no age"; limits are inclusive.
AGE_BANDS = BandSpec(
    name="age_band",
    first=Band(1, None, "1. SIN EDAD"),
    bands=(
        Band(2, 25, "2. HASTA 25 AÑOS"),
        Band(3, 30, "3. DE 25 A 30 AÑOS"),
        Band(4, 35, "4. DE 30 A 35 AÑOS"),
        Band(5, 40, "5. DE 35 A 40 AÑOS"),
        Band(6, 45, "6. DE 40 A 45 AÑOS"),
        Band(7, 50, "7. DE 45 A 50 AÑOS"),
        Band(8, 55, "8. DE 50 A 55 AÑOS"),
        Band(9, 60, "9. DE 55 A 60 AÑOS"),
        Band(10, 65, "10. DE 60 A 65 AÑOS"),
        Band(11, None, "11. MÁS DE 65 AÑOS"),
    ),
)

# Income bands in soles: zero income is "no income"; limits are inclusive.
INCOME_BANDS = BandSpec(
    name="income_band",
    first=Band(1, None, "1. SIN INGRESO"),
    bands=(
        Band(2, 1000, "2. HASTA 1000 SOLES"),
        Band(3, 2500, "3. DE 1000 A 2500 SOLES"),
        Band(4, 3500, "4. DE 2500 A 3500 SOLES"),
        Band(5, 7000, "5. DE 3500 A 7000 SOLES"),
        Band(6, 10000, "6. DE 7000 A 10000 SOLES"),
        Band(7, None, "7. DE 10,000 A MÁS"),
    ),
)

# Generations by age in whole years, inclusive ranges; anything else is unknown.
GENERATIONS: tuple[tuple[int, int | None, str], ...] = (
    (12, 27, "6. Z"),
    (28, 43, "5. Millennial"),
    (44, 59, "4. X"),
    (60, 78, "3. Baby Boomers"),
    (79, 96, "2. Silenciosa"),
    (97, None, "1. G.I."),
)
UNKNOWN_GENERATION = "0. Desconocida"

# Literal code dimensions: code and label.
SEX_MEMBERS = (("M", "MASCULINO"), ("F", "FEMENINO"), ("X", "EMPRESA"))
EMPLOYMENT_MEMBERS = (("A", "EMPLEADO FIJO"), ("C", "EMPLEADO CONTRATADO"), ("P", "PENSIONISTA"))
CHANNEL_MEMBERS = (("01", "AGENCIAS"), ("02", "DIGITAL"), ("03", "TELEMARKETING"))

# Short Spanish month names used in the month dimension label, January first.
MONTH_NAMES = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")

# Calendar of the month dimension.
CALENDAR_START = "201001"
CALENDAR_END = "201112"

# Members that the masters lack: the company segment and four district codes.
SEGMENT_PLACEHOLDERS = (("999999", "SEGMENTO FALTANTE EN EMPRESAS", "EMPRESAS"),)
GEO_PLACEHOLDERS = ("01", "0810003", "0811000", "0810006")

# Individuals are customers of these sexes; companies carry X.
INDIVIDUAL_SEXES = ("M", "F")

# RFM tiers: a weighted score below a cut gets the tier's label.
TIER_LOW, TIER_MID, TIER_HIGH = "1. Bajo", "2. Medio", "3. Alto"


@dataclass(frozen=True)
class RfmConfig:
    """Settings of the recency, frequency and monetary scoring."""

    as_of: date = date(2011, 1, 1)
    tiles: int = 5
    weights: tuple[int, int, int] = (1, 2, 3)
    cuts: tuple[int, int] = (20, 27)
    tiers: tuple[str, str, str] = (TIER_LOW, TIER_MID, TIER_HIGH)
    date_column: str = "signup_date"
    empty_date: date = date(1900, 1, 1)
    max_period: str | None = None      # score only fact rows up to this month
    rates: Rates = field(default_factory=Rates)


DEFAULT_RFM = RfmConfig()
