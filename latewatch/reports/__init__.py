"""Report queries over delay events and scored events. These modules do not write output."""
