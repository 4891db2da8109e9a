"""Five synthetic payloads and their manually calculated player stats.

The payloads cover a duplicate within a message, non-kill text, kills without a time, a redelivery,
a clan change, a self-kill and a player with no deaths. The 11 kill lines deduplicate to 7 events.
"""

from tests.support import MINUTE, make_envelope, make_message_id, format_kill_line

MESSAGE_IDS = [make_message_id(minute * MINUTE) for minute in range(4)]

_FIRST_PAYLOAD = make_envelope(
    MESSAGE_IDS[0],
    *(
        format_kill_line("Red/Ana", victim, "18:13")
        for victim in ("Blue/Bo", "Blue/Cy", "Blue/Bo")
    )
)
PAYLOADS = [
    _FIRST_PAYLOAD,
    make_envelope(
        MESSAGE_IDS[1],
        format_kill_line("Red/Ana", "Blue/Bo", None),
        "hello",
        format_kill_line("Blue/Bo", "Red/Ana", None),
    ),
    _FIRST_PAYLOAD,
    make_envelope(
        MESSAGE_IDS[2],
        format_kill_line("Red/Cy", "Blue/Bo", "18:15"),
        format_kill_line("Red/Cy", "Red/Cy", "18:15"),
    ),
    make_envelope(MESSAGE_IDS[3], format_kill_line("Gold/Di", "Red/Ana", "18:15")),
]

EXPECTED_STATS = {
    "Ana": ("Red", 3, 2, 1.5, 3, 2, 0, 2),
    "Bo": ("Blue", 1, 3, 0.33, 1, 2, 0, 1),
    "Cy": ("Red", 2, 2, 1.0, 2, 1, 0, 1),
    "Di": ("Gold", 1, 0, 1.0, 1, 0, 1, 0),
}
