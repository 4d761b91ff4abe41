"""Comparison of CSI files, the fixed-width card submissions sent to card companies."""
