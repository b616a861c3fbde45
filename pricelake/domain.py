"""Domain constants for the price feeds. Korean literals are data values and must not be changed."""

# The provider's four feeds.
CATEGORY_FEED = "api-1"
REGION_FEED = "api-10"
ECO_FEED = "api-13"
MARKET_FEED = "api-17"
FEEDS = (CATEGORY_FEED, REGION_FEED, ECO_FEED, MARKET_FEED)

# Trigger types for an ingestion run.
SCHEDULED = "scheduled"
BACKFILL = "backfill"

# The provider's result codes.
PROVIDER_OK = "000"
PROVIDER_NO_DATA = "001"

# Columns of the composite product key, from least to most specific.
PRODUCT_CODES = ("product_cls_cd", "category_cd", "item_cd", "kind_cd", "rank_cd")

# The only product class that is ingested.
RETAIL = "01"

# Region code and name for nationwide figures, and fallback names for unknown codes.
NATIONWIDE_CODE = "all"
NATIONWIDE_NAME = "전국"
UNKNOWN_REGION = "기타"
UNCLASSIFIED = "미분류"

# Cities that are ingested in full, mapped to the aliases used in column names.
MAJOR_CITIES = {
    "가온벌": "gaonbeol",
    "누리포": "nuripo",
    "다솔내": "dasolnae",
    "라온재": "raonjae",
    "마루울": "maruul",
}

# The two sales channels. Supermarket names end with a hyphen followed by the channel.
SUPERMARKET = "유통"
TRADITIONAL = "전통"

# Outlet types that sell eco-certified products, mapped to the aliases used in column names.
ECO_OUTLETS = {
    "대형점": "superstore",
    "조합": "coop",
    "전문매장": "specialty",
    "온라인": "online",
}

# Labels of the "average" and "normal year" summary rows the market feed sends with shelf prices.
SUMMARY_LABELS = ("평균", "평년")

# Sentinel value that disables the category filter.
ALL_CATEGORIES = "전체"

# Direction of the price change since the previous survey date.
DIRECTION_DOWN = "0"
DIRECTION_UP = "1"
DIRECTION_UNCHANGED = "2"

# Weekday names from Monday to Sunday, and the fallback for null dates.
WEEKDAYS = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")
UNKNOWN_WEEKDAY = "알수없음"
