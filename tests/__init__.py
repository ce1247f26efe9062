"""Tests of the tidepool library."""
