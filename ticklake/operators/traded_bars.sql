-- uses: daily_bars
SELECT symbol, date, cid, open, close, high, low, volume FROM daily_bars WHERE volume > 0
