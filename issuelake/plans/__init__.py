"""Silver loads, gold builds, reports and analyses as DataFrame plans."""
