"""The local time zone shared by all tables. Stored timestamps are timezone-naive."""

from datetime import datetime
from zoneinfo import ZoneInfo

from skylift.session import ship_module_to_executors

LOCAL_ZONE = "Asia/Kolkata"


def local_now() -> datetime:
    return datetime.now(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None)


ship_module_to_executors(__name__)
