"""Models for triaging differences and planning replays."""
