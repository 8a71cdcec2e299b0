-- Daily caps by exchange and sector, with subtotals.
SELECT date, breakdown,
       if(contains(breakdown, 'venue'), coalesce(venue, 'Unknown'), 'All') AS venue,
       if(contains(breakdown, 'sector'), coalesce(sector, 'Unknown'), 'All') AS sector,
       count(*) AS tickers, sum(market_cap) AS market_cap, count(*) FILTER (rank <= 100) AS members,
       sum(if(rank <= 100, market_cap, 0)) / sum(market_cap) AS index_share
FROM (SELECT *, unnest(['venue_sector', 'venue', 'sector', 'total']) AS breakdown
      FROM ($ranked_panel) LEFT JOIN listings USING (ticker)
      WHERE market_cap > 0)
GROUP BY 1, 2, 3, 4
