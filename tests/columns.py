"""Expected output schemas of the query plans, including column order and types."""

HITS = (
    "session_id string, hit_date date, hit_time double, hit_number int, hit_page_path string, event_category string, "
    "event_action string, target int"
)
SESSIONS = (
    "session_id string, client_id string, visit_date date, visit_time string, visit_number int, utm_source string, "
    "utm_medium string, utm_campaign string, utm_adcontent string, device_category string, device_brand string, "
    "device_screen_resolution string, device_browser string, geo_country string, geo_city string, device_os_y string, "
    "organic_traff int"
)
VISITS = (
    "session_id string, hit_date date, hit_time double, hit_number int, hit_page_path string, event_category string, "
    "event_action string, target int, client_id string, visit_date date, visit_time string, visit_number int, "
    "utm_source string, utm_medium string, utm_campaign string, utm_adcontent string, device_category string, "
    "device_brand string, device_screen_resolution string, device_browser string, geo_country string, "
    "geo_city string, device_os_y string, organic_traff int"
)


def schema_string(df) -> str:
    return ", ".join(map(" ".join, df.dtypes))
