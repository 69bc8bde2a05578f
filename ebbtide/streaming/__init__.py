"""Tables that are updated incrementally as data arrives.

No watermarks are used, because a file may arrive months late and must still update its event date.
"""
