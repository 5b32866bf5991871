"""Display labels shown to users: lanes, queues and upstream error responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position code -> lane label. Codes compare exactly (case-sensitive, untrimmed).
LANE_LABELS = {
    "TOP": "上路",
    "JUNGLE": "打野",
    "MIDDLE": "中路",
    "BOTTOM": "下路",
    "UTILITY": "輔助",
    "": "無路線",
}
# Marker for a null position, and the prefix of the fallback label.
UNKNOWN_POSITION = "未知"
UNKNOWN_LANE_PREFIX = "未知路線:"

# Queue id -> mode label (the first and third use full-width parentheses).
QUEUE_LABELS = {
    400: "Normal Draft Pick（一般選角）",
    420: "單雙積分 Solo/Duo Ranked",
    430: "Normal Blind Pick（一般盲選）",
    440: "彈性積分 Flex Ranked",
    450: "大亂鬥 ARAM",
    480: "一般(超速衝點)",
    750: "Clash 盃",
}
UNKNOWN_QUEUE_FORMAT = "未知模式 (QueueId=%d)"

# Upstream status -> (response status, title, detail, log level); anything else,
# a null status included, becomes the server-error row.
ERROR_CLASSES = {
    429: (429, "Too Many Requests", "查詢過快，請稍後再試試看!", "Warning"),
    400: (400, "Bad Request", "請求參數格式不正確，請確認輸入內容", "Information"),
    404: (404, "Player not found", "找不到玩家，請確認輸入的名稱與 TagLine 是否正確", "Information"),
}
SERVER_ERROR = (500, "Server error", "系統發生未預期的錯誤", "Error")


def _case(c: Column, mapping: dict, otherwise: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == F.lit(k), F.lit(v)) if expr is None
                else expr.when(c == F.lit(k), F.lit(v)))
    return expr.otherwise(otherwise)


def lane_label(position: Column) -> Column:
    """Lane label of a raw position code; null is read as the unknown marker first."""
    code = F.coalesce(position, F.lit(UNKNOWN_POSITION))
    return _case(code, LANE_LABELS, F.concat(F.lit(UNKNOWN_LANE_PREFIX), code))


def queue_label(queue_id: Column) -> Column:
    return _case(queue_id, QUEUE_LABELS, F.format_string(UNKNOWN_QUEUE_FORMAT, queue_id))


def classify_status(upstream_status: Column) -> Column:
    """Struct(status, title, detail, level) for a failed upstream call."""
    def row(t):
        return F.struct(F.lit(t[0]).alias("status"), F.lit(t[1]).alias("title"),
                        F.lit(t[2]).alias("detail"), F.lit(t[3]).alias("level"))
    expr = None
    for code, t in ERROR_CLASSES.items():
        cond = upstream_status == F.lit(code)
        expr = F.when(cond, row(t)) if expr is None else expr.when(cond, row(t))
    return expr.otherwise(row(SERVER_ERROR))


def endpoint_family(path: Column) -> Column:
    """Upstream endpoint family of a request path."""
    return (F.when(path.startswith("/riot/account/"), "account")
            .when(path.endswith("/timeline"), "timeline")
            .when(path.contains("/by-puuid/"), "match_ids")
            .otherwise("match"))
