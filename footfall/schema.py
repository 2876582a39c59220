"""Session table column names, grouped by role."""

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

SESSION_KEY = ("session_key",)
VISITOR_KEY = ("split", "visitor_id")
# The tracker's session identifier, used to match corrections in the feed.
NATURAL_KEY = ("session_id", "visit_start_time")

# Placeholders the tracker writes for unknown values. UNKNOWN_DOMAIN applies to network domains.
NOT_SET = "(not set)"
NOT_AVAILABLE = "not available in demo dataset"
UNKNOWN_DOMAIN = "unknown.unknown"
PLACEHOLDERS = (NOT_SET, NOT_AVAILABLE, UNKNOWN_DOMAIN)

CATEGORY_COLUMNS = (
    "channel_grouping",
    "device_category",
    "browser",
    "operating_system",
    "city",
    "continent",
    "country",
    "metro",
    "network_domain",
    "region",
    "sub_continent",
    "gcl_id",
    "page",
    "ad_network_type",
    "ad_content",
    "slot",
    "campaign",
    "keyword",
    "medium",
    "referral_path",
    "source",
)

LABEL_ENCODED_COLUMNS = (*CATEGORY_COLUMNS, "is_video_ad", "is_true_direct")

TARGET_ENCODED_COLUMNS = (
    "channel_grouping",
    "device_category",
    "browser",
    "operating_system",
    "campaign",
    "keyword",
    "medium",
    "referral_path",
    "source",
    "city",
    "continent",
    "country",
    "metro",
    "network_domain",
    "region",
    "sub_continent",
)

CHANNEL_AND_DEVICE_COLUMNS = (
    "channel_grouping",
    "browser",
    "operating_system",
    "device_category",
)

# Columns that hold a constant, a placeholder or null in nearly all sessions.
UNINFORMATIVE_COLUMNS = (
    "visits",
    "social_engagement_type",
    "campaign_code",
    "criteria_parameters",
    "city_id",
    "latitude",
    "longitude",
    "network_location",
    "browser_size",
    "browser_version",
    "flash_version",
    "language",
    "mobile_device_branding",
    "mobile_device_info",
    "mobile_device_marketing_name",
    "mobile_device_model",
    "mobile_input_selector",
    "operating_system_version",
    "screen_colors",
    "screen_resolution",
)

# All columns of the flat session table except its key, in storage order.
SESSION_COLUMNS = (
    "split",
    "visitor_id",
    "session_id",
    "visit_id",
    "visit_start_time",
    "visit_number",
    "visit_date",
    "channel_grouping",
    "social_engagement_type",
    "browser",
    "operating_system",
    "device_category",
    "is_mobile",
    "browser_size",
    "browser_version",
    "flash_version",
    "language",
    "mobile_device_branding",
    "mobile_device_info",
    "mobile_device_marketing_name",
    "mobile_device_model",
    "mobile_input_selector",
    "operating_system_version",
    "screen_colors",
    "screen_resolution",
    "continent",
    "sub_continent",
    "country",
    "region",
    "metro",
    "city",
    "network_domain",
    "city_id",
    "latitude",
    "longitude",
    "network_location",
    "visits",
    "hits",
    "pageviews",
    "bounces",
    "new_visits",
    "transaction_revenue",
    "source",
    "medium",
    "campaign",
    "campaign_code",
    "keyword",
    "referral_path",
    "ad_content",
    "is_true_direct",
    "ad_network_type",
    "gcl_id",
    "page",
    "slot",
    "is_video_ad",
    "criteria_parameters",
)
