from spotwatt.cli import main

raise SystemExit(main())
