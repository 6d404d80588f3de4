-- uses: daily_returns
SELECT market_date, if(daily_return > 0, 'gainer', 'loser') AS mover_side,
       (row_number() OVER (
         PARTITION BY market_date, daily_return > 0 ORDER BY abs(daily_return) DESC, id
       ))::INTEGER AS list_position,
       id, close_price, daily_return
FROM daily_returns
WHERE daily_return <> 0
QUALIFY list_position <= 10
