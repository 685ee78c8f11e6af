"""Explicit schemas for the input tables. Schema inference is never used."""

TRIPS = (
    "trip_id bigint, driver_id bigint, pickup_datetime string, dropoff_datetime string, passenger_count int, "
    "pickup_loc_id bigint, dropoff_loc_id bigint, trip_distance double, fare_amount double"
)
TRIP_FEED = (
    "feed_index bigint, driver string, pickup_datetime string, dropoff_datetime string, passenger_count int, "
    "pickup_loc_name string, dropoff_loc_name string, trip_distance double, fare_amount double"
)
DRIVERS = "driver_id bigint, given_name string, last_name string"
LOCATION_NAMES = "location_id bigint, loc_name string"

CALENDAR_FILE = (
    "listing_id bigint, calendar_date string, availability string, price string, adjusted_price string, "
    "minimum_nights string, maximum_nights string"
)
LISTING_CALENDAR = f"{CALENDAR_FILE}, state_code string, file_name string"

QUOTE_FILE = (
    "line_no int, quote_date string, open_price double, high_price double, low_price double, close_price double, "
    "volume bigint"
)

NUTRIENTS = ("calories", "carbohydrates_g", "sugars_g", "fat_g", "protein_g", "fiber_g")
NUTRIENT_FILE = ", ".join(f"{name} double" for name in NUTRIENTS)
RECIPES = (
    "recipe_id bigint, title string, url string, publisher string, category string, publication_year string, "
    "has_video string, ingredients string, prep_minutes int, cook_minutes int, ready_minutes int, servings int, "
    f"{NUTRIENT_FILE}, sodium_mg string"
)
REVIEWS = "review_id bigint, user_id bigint, recipe_id bigint, rating int, is_made int, review_text string, date_added string"

TRANSIT_LINKS = "network_id bigint, row_no int, start_station string, stop_station string, line_no int, color string"
NODE_LINK = (
    "nodes array<struct<name: string, value: bigint>>, "
    "links array<struct<source: bigint, target: bigint, value: bigint>>"
)

VENUE_DETAILS = (
    "stars double, is_open int, "
    "attributes struct<wifi: string, price_range: int, note: string, parking: struct<lot: boolean, street: boolean>>, "
    "hours struct<monday: string, tuesday: string, wednesday: string, thursday: string, friday: string, "
    "saturday: string, sunday: string>"
)

SENTENCE_PAIRS = "doc_id bigint, pair_no int, source_text string, target_text string"
