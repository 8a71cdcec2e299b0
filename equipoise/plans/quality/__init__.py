"""Data quality checks that find invalid or missing inputs and measure their index impact."""
