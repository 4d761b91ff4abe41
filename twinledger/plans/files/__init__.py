"""File-level processing shared by both settlement file types: selection, quarantine and daily reports."""
